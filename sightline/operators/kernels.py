"""NumPy image kernels applied to a stack of same-shape gray planes (batch, height, width).

These run inside Arrow-batched pandas UDFs (see ``operators.filters``): Spark partitions the rows
and ships whole column batches; each kernel then processes every image of one shape in a batch
with array operations, instead of a per-pixel loop.
"""

from __future__ import annotations

import math

import numpy as np

PAD_MODES = {"nearest": "edge", "mirror": "symmetric", "zero": "constant"}


def _pad(x: np.ndarray, r: int, border: str) -> np.ndarray:
    return np.pad(x, ((0, 0), (r, r), (r, r)), mode=PAD_MODES[border])


def gaussian_taps(sigma: float) -> np.ndarray:
    """Normalised 1-D Gaussian weights for k = -r..r with r = floor(4 sigma + 0.5)."""
    radius = int(math.floor(4.0 * sigma + 0.5))
    k = np.arange(-radius, radius + 1, dtype=np.float64)
    w = np.exp(-(k * k) / (2.0 * sigma * sigma))
    return w / w.sum()


def blur(x: np.ndarray, sigma: float) -> np.ndarray:
    """Separable Gaussian: along rows, then along columns; edge pixels repeat."""
    if sigma <= 0:
        return x.copy()
    taps = gaussian_taps(sigma)
    r = (taps.size - 1) // 2
    _, h, w = x.shape
    p = np.pad(x, ((0, 0), (0, 0), (r, r)), mode="edge")
    rows = sum(t * p[:, :, k:k + w] for k, t in enumerate(taps))
    p = np.pad(rows, ((0, 0), (r, r), (0, 0)), mode="edge")
    return sum(t * p[:, k:k + h, :] for k, t in enumerate(taps))


def gradients(x: np.ndarray, smooth, border: str):
    """gx = sum_dy s(dy) (p(y+dy, x+1) - p(y+dy, x-1)); gy likewise with the axes swapped."""
    _, h, w = x.shape
    p = _pad(x, 1, border)
    gx = sum(s * (p[:, 1 + d:1 + d + h, 2:2 + w] - p[:, 1 + d:1 + d + h, 0:w]) for d, s in zip((-1, 0, 1), smooth))
    gy = sum(s * (p[:, 2:2 + h, 1 + d:1 + d + w] - p[:, 0:h, 1 + d:1 + d + w]) for d, s in zip((-1, 0, 1), smooth))
    return gx, gy


def sobel(x: np.ndarray) -> np.ndarray:
    """Normalised Sobel magnitude sqrt((gx² + gy²) / 2); smoothing 1/4, 2/4, 1/4; mirror border."""
    gx, gy = gradients(x, (0.25, 0.5, 0.25), "mirror")
    return np.sqrt((gx * gx + gy * gy) / 2.0)


def prewitt(x: np.ndarray) -> np.ndarray:
    """Normalised Prewitt magnitude; smoothing 1/3 each; mirror border."""
    third = 1.0 / 3.0
    gx, gy = gradients(x, (third, third, third), "mirror")
    return np.sqrt((gx * gx + gy * gy) / 2.0)


def gradient_magnitude(x: np.ndarray) -> np.ndarray:
    """Unnormalised Sobel magnitude sqrt(gx² + gy²); smoothing 1, 2, 1; zero border."""
    gx, gy = gradients(x, (1.0, 2.0, 1.0), "zero")
    return np.sqrt(gx * gx + gy * gy)


def roberts(x: np.ndarray) -> np.ndarray:
    """RMS of p(y,x) - p(y+1,x+1) and p(y,x+1) - p(y+1,x); the last row and column repeat."""
    p = np.pad(x, ((0, 0), (0, 1), (0, 1)), mode="edge")
    d1 = p[:, :-1, :-1] - p[:, 1:, 1:]
    d2 = p[:, :-1, 1:] - p[:, 1:, :-1]
    return np.sqrt((d1 * d1 + d2 * d2) / 2.0)


def laplacian(x: np.ndarray) -> np.ndarray:
    """4 p(y, x) minus the four neighbours; mirror border."""
    _, h, w = x.shape
    p = _pad(x, 1, "mirror")
    return 4 * x - p[:, 0:h, 1:w + 1] - p[:, 2:h + 2, 1:w + 1] - p[:, 1:h + 1, 0:w] - p[:, 1:h + 1, 2:w + 2]


def disk(radius: int) -> list[tuple[int, int]]:
    """Offsets (dy, dx) with dy² + dx² <= r²."""
    return [(dy, dx) for dy in range(-radius, radius + 1) for dx in range(-radius, radius + 1)
            if dy * dy + dx * dx <= radius * radius]


def _extreme(x: np.ndarray, radius: int, largest: bool) -> np.ndarray:
    _, h, w = x.shape
    fill = -np.inf if largest else np.inf
    p = np.pad(x, ((0, 0), (radius, radius), (radius, radius)), mode="constant", constant_values=fill)
    views = [p[:, radius + dy:radius + dy + h, radius + dx:radius + dx + w] for dy, dx in disk(radius)]
    return np.max(views, axis=0) if largest else np.min(views, axis=0)


def erode(x, radius):
    return _extreme(x, radius, largest=False)


def dilate(x, radius):
    return _extreme(x, radius, largest=True)


MORPHOLOGY = {
    "erode": erode,
    "dilate": dilate,
    "open": lambda x, radius: dilate(erode(x, radius), radius),
    "close": lambda x, radius: erode(dilate(x, radius), radius),
    "outer": lambda x, radius: dilate(x, radius) - x,
    "inner": lambda x, radius: x - erode(x, radius),
}
MORPHOLOGY_OPS = list(MORPHOLOGY)


def morphology(x: np.ndarray, radius: int) -> dict[str, np.ndarray]:
    """Erosion, dilation, opening, closing and the two gradients with a disk; outside is ignored."""
    return {op: run(x, radius) for op, run in MORPHOLOGY.items()}


def rescale(x: np.ndarray) -> np.ndarray:
    """Per-image min-max stretch to [0, 1]; a constant image becomes 0."""
    lo = x.min(axis=(1, 2), keepdims=True)
    hi = x.max(axis=(1, 2), keepdims=True)
    span = hi - lo
    return np.where(span > 0, (x - lo) / np.where(span > 0, span, 1.0), 0.0)


def _bilinear_zero(x: np.ndarray, dy: float, dx: float) -> np.ndarray:
    """x sampled at (y + dy, x + dx) by bilinear interpolation, 0 outside the image."""
    _, h, w = x.shape
    y0, x0 = math.floor(dy), math.floor(dx)
    fy, fx = dy - y0, dx - x0
    pad = int(max(abs(y0), abs(x0))) + 2
    p = np.pad(x, ((0, 0), (pad, pad), (pad, pad)))
    out = np.zeros_like(x)
    for oy, wy in ((y0, 1 - fy), (y0 + 1, fy)):
        for ox, wx in ((x0, 1 - fx), (x0 + 1, fx)):
            if wy * wx > 0:
                out = out + wy * wx * p[:, pad + oy:pad + oy + h, pad + ox:pad + ox + w]
    return out


def lbp(x: np.ndarray, radius: int) -> np.ndarray:
    """Uniform LBP code per pixel: ones among 8 ring neighbours >= centre, or 9 if the ring is not uniform.

    Interpolation weights of a diagonal neighbour sum to 1 only up to rounding, so the comparison
    allows a relative slack of 1e-9 (a neighbour equal to the centre counts as >=).
    """
    bits = []
    slack = 1e-9 * np.maximum(np.abs(x), 1.0)
    for k in range(8):
        dy = round(-radius * math.sin(2 * math.pi * k / 8), 5)
        dx = round(radius * math.cos(2 * math.pi * k / 8), 5)
        bits.append(_bilinear_zero(x, dy, dx) >= x - slack)
    b = np.stack(bits)
    changes = (b != np.roll(b, 1, axis=0)).sum(axis=0)
    return np.where(changes <= 2, b.sum(axis=0), 9).astype(np.float64)


def equalize(x: np.ndarray, bins: int = 256) -> np.ndarray:
    """Histogram equalisation per image over its own [min, max]; a constant image maps to 1."""
    out = np.empty_like(x)
    for i, img in enumerate(x):
        lo, hi = float(img.min()), float(img.max())
        if hi <= lo:
            out[i] = 1.0
            continue
        counts, edges = np.histogram(img, bins=bins, range=(lo, hi))
        cdf = np.cumsum(counts) / img.size
        centres = (edges[:-1] + edges[1:]) / 2.0
        out[i] = np.interp(img, centres, cdf)
    return out


# ---------------------------------------------------------------- texture and descriptors

GLCM_OFFSETS = [(0, 1), (-1, 1), (-1, 0), (-1, -1)]
GLCM_PROPERTIES = ["contrast", "dissimilarity", "homogeneity", "energy", "correlation"]


def glcm_features(img: np.ndarray, levels: int = 256) -> np.ndarray:
    """Co-occurrence statistics at distance 1 and four angles, property-major (20 values)."""
    lo, hi = float(img.min()), float(img.max())
    q = np.zeros(img.shape, dtype=np.int64) if hi <= lo else np.floor((img - lo) * 255.0 / (hi - lo)).astype(np.int64)
    q = np.clip(q, 0, levels - 1)
    h, w = q.shape
    i_idx, j_idx = np.meshgrid(np.arange(levels), np.arange(levels), indexing="ij")
    props = {p: [] for p in GLCM_PROPERTIES}
    for dr, dc in GLCM_OFFSETS:
        r0, r1 = max(0, -dr), min(h, h - dr)
        c0, c1 = max(0, -dc), min(w, w - dc)
        a = q[r0:r1, c0:c1].ravel()
        b = q[r0 + dr:r1 + dr, c0 + dc:c1 + dc].ravel()
        m = np.bincount(a * levels + b, minlength=levels * levels).reshape(levels, levels).astype(np.float64)
        m = m + m.T
        total = m.sum()
        p = m / total if total > 0 else m
        diff = i_idx - j_idx
        props["contrast"].append(float((p * diff * diff).sum()))
        props["dissimilarity"].append(float((p * np.abs(diff)).sum()))
        props["homogeneity"].append(float((p / (1.0 + diff * diff)).sum()))
        props["energy"].append(float(np.sqrt((p * p).sum())))
        mi, mj = (p * i_idx).sum(), (p * j_idx).sum()
        si = np.sqrt((p * (i_idx - mi) ** 2).sum())
        sj = np.sqrt((p * (j_idx - mj) ** 2).sum())
        corr = 1.0 if si < 1e-15 or sj < 1e-15 else float((p * (i_idx - mi) * (j_idx - mj)).sum() / (si * sj))
        props["correlation"].append(corr)
    return np.array([v for name in GLCM_PROPERTIES for v in props[name]])


def region_stats(img: np.ndarray) -> np.ndarray:
    """Per cell of a 3x3 grid: mean, population std, mean gradient magnitude and IQR (36 values)."""
    h, w = img.shape
    ch, cw = h // 3, w // 3
    grad = gradient_magnitude(img[None])[0]
    out = []
    for r in range(3):
        for c in range(3):
            cell = img[r * ch:(r + 1) * ch, c * cw:(c + 1) * cw]
            g = grad[r * ch:(r + 1) * ch, c * cw:(c + 1) * cw]
            if cell.size == 0:
                out.extend([0.0, 0.0, 0.0, 0.0])
                continue
            q75, q25 = np.percentile(cell, [75, 25])
            out.extend([float(cell.mean()), float(cell.std()), float(g.mean()), float(q75 - q25)])
    return np.array(out)


def hog(img: np.ndarray, orientations: int, cell: int, block: int = 2) -> np.ndarray:
    """Histogram of oriented gradients: unsigned orientation bins per cell, L2-Hys per block.

    Width orientations * block² * (side // cell - block + 1)²; empty if the image has fewer cells.
    """
    img = img.astype(np.float64)
    gy = np.zeros_like(img)
    gx = np.zeros_like(img)
    gy[1:-1, :] = img[2:, :] - img[:-2, :]
    gx[:, 1:-1] = img[:, 2:] - img[:, :-2]
    mag = np.hypot(gx, gy)
    ang = np.rad2deg(np.arctan2(gy, gx)) % 180.0
    ny, nx = img.shape[0] // cell, img.shape[1] // cell
    if ny < block or nx < block:
        return np.zeros(0)
    width = 180.0 / orientations
    bins = np.minimum((ang // width).astype(np.int64), orientations - 1)
    hist = np.zeros((ny, nx, orientations))
    m = mag[:ny * cell, :nx * cell].reshape(ny, cell, nx, cell)
    b = bins[:ny * cell, :nx * cell].reshape(ny, cell, nx, cell)
    for o in range(orientations):
        hist[:, :, o] = np.where(b == o, m, 0.0).sum(axis=(1, 3)) / (cell * cell)
    eps = 1e-5
    out = []
    for by in range(ny - block + 1):
        for bx in range(nx - block + 1):
            v = hist[by:by + block, bx:bx + block, :].ravel()
            v = v / np.sqrt((v * v).sum() + eps * eps)
            v = np.minimum(v, 0.2)
            v = v / np.sqrt((v * v).sum() + eps * eps)
            out.append(v)
    return np.concatenate(out)


def clahe(img: np.ndarray, clip_limit: float = 0.03, bins: int = 256, grid: int = 8) -> np.ndarray:
    """Contrast-limited adaptive equalisation of a unit-range image (Zuiderveld 1994).

    Tiles of side // grid pixels; each tile's histogram is clipped at clip_limit * pixels and the
    excess redistributed evenly; pixel values are blended bilinearly between the four nearest tile
    mappings. The output is stretched to [0, 1].
    """
    h, w = img.shape
    th, tw = max(h // grid, 1), max(w // grid, 1)
    ny, nx = max(h // th, 1), max(w // tw, 1)
    q = np.clip((img * (bins - 1)).round().astype(np.int64), 0, bins - 1)
    maps = np.zeros((ny, nx, bins))
    for ty in range(ny):
        for tx in range(nx):
            tile = q[ty * th:(ty + 1) * th if ty < ny - 1 else h, tx * tw:(tx + 1) * tw if tx < nx - 1 else w]
            hist = np.bincount(tile.ravel(), minlength=bins).astype(np.float64)
            limit = max(clip_limit * tile.size, 1.0)
            excess = np.maximum(hist - limit, 0).sum()
            hist = np.minimum(hist, limit) + excess / bins
            cdf = np.cumsum(hist)
            maps[ty, tx] = cdf / cdf[-1]
    cy = (np.arange(h) + 0.5) / th - 0.5
    cx = (np.arange(w) + 0.5) / tw - 0.5
    y0 = np.clip(np.floor(cy).astype(int), 0, ny - 1)
    x0 = np.clip(np.floor(cx).astype(int), 0, nx - 1)
    y1 = np.clip(y0 + 1, 0, ny - 1)
    x1 = np.clip(x0 + 1, 0, nx - 1)
    fy = np.clip(cy - y0, 0, 1)[:, None]
    fx = np.clip(cx - x0, 0, 1)[None, :]
    Y0, X0 = np.meshgrid(y0, x0, indexing="ij")
    Y1, X1 = np.meshgrid(y1, x1, indexing="ij")
    v00 = maps[Y0, X0, q]
    v01 = maps[Y0, X1, q]
    v10 = maps[Y1, X0, q]
    v11 = maps[Y1, X1, q]
    out = (1 - fy) * ((1 - fx) * v00 + fx * v01) + fy * ((1 - fx) * v10 + fx * v11)
    lo, hi = out.min(), out.max()
    return (out - lo) / (hi - lo) if hi > lo else np.zeros_like(out)


def canny(img: np.ndarray, sigma: float = 1.0, low: float = 0.1, high: float = 0.2) -> np.ndarray:
    """Canny edge mask (Canny 1986): blur, Sobel gradients, non-maximum suppression, hysteresis."""
    smooth = blur(img[None], sigma)[0]
    gx, gy = gradients(smooth[None], (1.0, 2.0, 1.0), "nearest")
    gx, gy = gx[0], gy[0]
    mag = np.hypot(gx, gy)
    angle = (np.rad2deg(np.arctan2(gy, gx)) + 180.0) % 180.0
    h, w = img.shape
    p = np.pad(mag, 1)
    direction = np.zeros((h, w), dtype=np.int64)
    direction[(angle >= 22.5) & (angle < 67.5)] = 1
    direction[(angle >= 67.5) & (angle < 112.5)] = 2
    direction[(angle >= 112.5) & (angle < 157.5)] = 3
    steps = {0: (0, 1), 1: (1, 1), 2: (1, 0), 3: (1, -1)}
    keep = np.zeros((h, w), dtype=bool)
    for d, (dy, dx) in steps.items():
        a = p[1 + dy:1 + dy + h, 1 + dx:1 + dx + w]
        b = p[1 - dy:1 - dy + h, 1 - dx:1 - dx + w]
        keep |= (direction == d) & (mag >= a) & (mag >= b)
    peak = mag.max()
    thin = np.where(keep, mag, 0.0) / peak if peak > 0 else np.zeros_like(mag)
    strong = thin >= high
    weak = thin >= low
    edges = strong.copy()
    while True:
        grown = np.pad(edges, 1)
        near = np.zeros_like(edges)
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                near |= grown[1 + dy:1 + dy + h, 1 + dx:1 + dx + w]
        nxt = weak & near
        if (nxt == edges).all():
            break
        edges = nxt | edges
    return edges.astype(np.float64)


def hessian_eigen(img: np.ndarray, sigma: float):
    """Eigenvalues (|l1| <= |l2|) of the scale-normalised Hessian of a Gaussian-blurred image."""
    s = blur(img[None], sigma)[0]
    gy, gx = np.gradient(s)
    hyy, hyx = np.gradient(gy)
    hxy, hxx = np.gradient(gx)
    hxx, hyy, hxy = hxx * sigma ** 2, hyy * sigma ** 2, (hxy + hyx) / 2 * sigma ** 2
    tmp = np.sqrt((hxx - hyy) ** 2 + 4 * hxy ** 2)
    a = (hxx + hyy + tmp) / 2
    b = (hxx + hyy - tmp) / 2
    swap = np.abs(a) > np.abs(b)
    return np.where(swap, b, a), np.where(swap, a, b)


def frangi(img: np.ndarray, sigmas=(1, 3, 5, 7, 9), beta: float = 0.5, gamma: float | None = None) -> np.ndarray:
    """Frangi vesselness for dark ridges (Frangi et al. 1998): maximum response over scales."""
    best = np.zeros_like(img, dtype=np.float64)
    for sigma in sigmas:
        l1, l2 = hessian_eigen(img, float(sigma))
        rb = np.where(l2 != 0, l1 / np.where(l2 != 0, l2, 1), 0.0) ** 2
        s2 = l1 ** 2 + l2 ** 2
        g = gamma if gamma is not None else max(np.sqrt(s2.max()) / 2.0, 1e-12)
        v = np.exp(-rb / (2 * beta ** 2)) * (1 - np.exp(-s2 / (2 * g ** 2)))
        v[l2 < 0] = 0.0
        best = np.maximum(best, v)
    return best


def _line_matrix(taps: np.ndarray, n: int, border: str) -> np.ndarray:
    """Matrix M such that ``line @ M`` is a line of ``n`` pixels weighted by ``taps`` around each pixel."""
    r = taps.size // 2
    fill = {"constant_values": -1} if border == "zero" else {}
    source = np.pad(np.arange(n), r, mode=PAD_MODES[border], **fill)
    out = np.zeros((n, n))
    for k, tap in enumerate(taps):
        inside = source[k:k + n] >= 0
        np.add.at(out, (source[k:k + n][inside], np.flatnonzero(inside)), tap)
    return out


GABOR_ANGLES = [0.0, math.pi / 4, math.pi / 2, 3 * math.pi / 4]


def gabor_bank(x: np.ndarray, frequencies=(0.1, 0.4), sigma: float | None = None, border: str = "zero") -> np.ndarray:
    """Real Gabor responses of each plane, frequency-major then angle 0, 45, 90, 135 degrees.

    The filter is a round Gaussian times cos(a x + b y) = cos(a x) cos(b y) - sin(a x) sin(b y), so each
    response is the difference of two filters that run along the rows and then along the columns.
    """
    _, h, w = x.shape
    out = []
    for f in frequencies:
        s = sigma if sigma is not None else 0.56 / f
        at = np.arange(-math.ceil(3 * s), math.ceil(3 * s) + 1, dtype=np.float64)
        gauss = np.exp(-(at * at) / (2 * s * s)) / (math.sqrt(2 * math.pi) * s)
        for theta in GABOR_ANGLES:
            along, down = 2 * math.pi * f * math.cos(theta) * at, 2 * math.pi * f * math.sin(theta) * at
            even, odd = (
                _line_matrix(gauss * wave(down), h, border).T @ (x @ _line_matrix(gauss * wave(along), w, border))
                for wave in (np.cos, np.sin)
            )
            out.append(even - odd)
    return np.stack(out, axis=1)


def slic_labels(rgb: np.ndarray, segments: int, compactness: float = 10.0, iterations: int = 10) -> np.ndarray:
    """SLIC superpixel labels (Achanta et al. 2012): k-means over colour and position on a grid."""
    h, w, _ = rgb.shape
    step = max(int(math.sqrt(h * w / max(segments, 1))), 1)
    ys, xs = np.mgrid[step // 2:h:step, step // 2:w:step]
    centres = np.column_stack([ys.ravel(), xs.ravel()]).astype(np.float64)
    colours = rgb[ys.ravel(), xs.ravel()].astype(np.float64)
    yy, xx = np.mgrid[0:h, 0:w]
    pix = rgb.reshape(-1, 3).astype(np.float64)
    pos = np.column_stack([yy.ravel(), xx.ravel()]).astype(np.float64)
    labels = np.zeros(h * w, dtype=np.int64)
    ratio = compactness / step
    for _ in range(iterations):
        dc = ((pix[:, None, :] - colours[None, :, :]) ** 2).sum(-1)
        ds = ((pos[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        labels = np.argmin(dc + (ratio ** 2) * ds, axis=1)
        for k in range(centres.shape[0]):
            member = labels == k
            if member.any():
                centres[k] = pos[member].mean(0)
                colours[k] = pix[member].mean(0)
    return labels.reshape(h, w)


def superpixel_means(rgb: np.ndarray, gray: np.ndarray) -> np.ndarray:
    """Mean R, G, B and gray of every SLIC segment, segment-major."""
    h, w, _ = rgb.shape
    segments = max(10, int(h * w / 100))
    labels = slic_labels(rgb, segments)
    feats = []
    for k in np.unique(labels):
        m = labels == k
        feats.extend([*rgb[m].mean(0), gray[m].mean()])
    return np.array(feats)
