"""Planar polygon overlay by vertical slab decomposition (numpy, runs inside tasks).

The plane is cut into vertical slabs at every vertex and every edge crossing.
Inside a slab no two edges cross, so the edges sorted by height split it into
trapezoids. Each edge belongs to an *operand* (a polygon, whose rings are
filled by the even-odd rule) and each operand to a *class* (for example "the
protected area", "the country", "the ecoregion"). A point is in a class when
an odd number of edges of at least one of its operands lie below it; a set
predicate over classes (union, intersection, ...) picks the trapezoids to keep.

From the kept trapezoids we get, exactly and without tracing, the WGS84
authalic area (Gauss-Legendre quadrature of q along the straight trapezoid
sides), the planar area and first moments (centroid), and the connected
pieces (trapezoids sharing a boundary of positive length). Ring tracing turns
the pieces back into polygons when a shape is needed.

Vertical edges never matter for the fill and are dropped; coincident edges
(shared borders) give zero-height trapezoids, which are dropped too.
"""

from __future__ import annotations

import math

import numpy as np

from tidewater.functions.geodesy import KM2_PER_Q, segment_q_integral_np

EPS = 1e-12
SNAP = 1e9  # vertex snapping for ring tracing: 1e-9 degree


def ring_edges_np(xs: np.ndarray, ys: np.ndarray):
    """Edges of one ring given its vertices (closing edge added if the ring is open)."""
    if len(xs) < 2:
        return np.empty((0, 4))
    if xs[0] != xs[-1] or ys[0] != ys[-1]:
        xs = np.append(xs, xs[0])
        ys = np.append(ys, ys[0])
    e = np.column_stack([xs[:-1], ys[:-1], xs[1:], ys[1:]])
    keep = (e[:, 0] != e[:, 2]) | (e[:, 1] != e[:, 3])
    return e[keep]


class Trapezoids:
    """Kept trapezoids of one overlay and their measures."""

    def __init__(self, xl, xr, ylb, yrb, ylt, yrt, slab, gap_rank):
        self.xl, self.xr = xl, xr
        self.ylb, self.yrb, self.ylt, self.yrt = ylb, yrb, ylt, yrt
        self.slab = slab
        self.gap_rank = gap_rank
        self._comp = None

    def __len__(self):
        return len(self.xl)

    def areas_km2(self) -> np.ndarray:
        top = segment_q_integral_np(self.xl, self.ylt, self.xr, self.yrt)
        bot = segment_q_integral_np(self.xl, self.ylb, self.xr, self.yrb)
        return KM2_PER_Q * (top - bot)

    def planar(self):
        """Planar area and first moments (x, y) of each trapezoid (Simpson, exact here)."""
        w = self.xr - self.xl
        hl, hr = self.ylt - self.ylb, self.yrt - self.yrb
        xm = (self.xl + self.xr) / 2
        hm = (hl + hr) / 2
        area = w * hm
        mx = w / 6 * (self.xl * hl + 4 * xm * hm + self.xr * hr)
        def sq(t, b):
            return (t * t - b * b) / 2

        tm, bm = (self.ylt + self.yrt) / 2, (self.ylb + self.yrb) / 2
        my = w / 6 * (sq(self.ylt, self.ylb) + 4 * sq(tm, bm) + sq(self.yrt, self.yrb))
        return area, mx, my

    def components(self, pairs_v, pairs_h) -> np.ndarray:
        n = len(self)
        parent = np.arange(n)
        if n == 0:
            return parent
        a = np.concatenate([pairs_v[0], pairs_h[0]]).astype(np.int64)
        b = np.concatenate([pairs_v[1], pairs_h[1]]).astype(np.int64)
        while len(a):
            pa, pb = parent[a], parent[b]
            if np.all(pa == pb):
                break
            m = np.minimum(pa, pb)
            np.minimum.at(parent, pa, m)
            np.minimum.at(parent, pb, m)
            while True:
                nxt = parent[parent]
                if np.array_equal(nxt, parent):
                    break
                parent = nxt
        _, comp = np.unique(parent, return_inverse=True)
        return comp


def _interp(xa, ya, xb, yb, x):
    t = (x - xa) / (xb - xa)
    y = ya + t * (yb - ya)
    y = np.where(x == xa, ya, y)
    return np.where(x == xb, yb, y)


def overlay(edges: np.ndarray, operand: np.ndarray, klass: np.ndarray, predicate, n_classes: int,
            group: np.ndarray | None = None):
    """Decompose and select.

    ``edges``: (n, 4) x1, y1, x2, y2. ``operand``: int id per edge (parity is
    counted per operand). ``klass``: class per edge (0..n_classes-1).
    ``predicate``: function of a boolean (n_gaps, n_classes) array returning
    the kept mask. ``group``: plane each edge lies in, so that one call works on many small overlays.
    Returns a :class:`Trapezoids` with adjacency pairs and the group of each trapezoid.
    """
    e = np.asarray(edges, dtype=float).reshape(-1, 4)
    nv = e[:, 0] != e[:, 2]
    e, operand, klass = e[nv], np.asarray(operand)[nv], np.asarray(klass)[nv]
    group = np.zeros(len(e), int) if group is None else group[nv]
    swap = e[:, 0] > e[:, 2]
    xa = np.where(swap, e[:, 2], e[:, 0])
    ya = np.where(swap, e[:, 3], e[:, 1])
    xb = np.where(swap, e[:, 0], e[:, 2])
    yb = np.where(swap, e[:, 1], e[:, 3])
    xs, i0, i1 = _slabs(xa, xb, group)
    inc = _incidences(xa, ya, xb, yb, xs, i0, i1)
    if inc is not None:
        xs, inc = _split_crossings(xa, ya, xb, yb, xs, inc)
    if inc is None:
        empty = np.empty(0)
        t = Trapezoids(empty, empty, empty, empty, empty, empty, empty.astype(int), empty.astype(int))
        t.pairs = (np.empty((2, 0), int), np.empty((2, 0), int))
        t.edge_info, t.group = None, empty.astype(int)
        return t
    ei, s, yl, yr = inc
    order = np.lexsort((operand[ei], yl, (yl + yr) / 2, s))
    ei, s, yl, yr = ei[order], s[order], yl[order], yr[order]
    n = len(ei)
    op = operand[ei]
    # running number of operands with odd parity, per class, after each incidence
    o2 = np.lexsort((np.arange(n), op, s))
    grp_start = np.ones(n, bool)
    grp_start[1:] = (s[o2][1:] != s[o2][:-1]) | (op[o2][1:] != op[o2][:-1])
    idx = np.arange(n)
    start_pos = np.maximum.accumulate(np.where(grp_start, idx, 0))
    k_in_grp = idx - start_pos
    delta_sorted = np.where(k_in_grp % 2 == 0, 1, -1)
    delta = np.empty(n, int)
    delta[o2] = delta_sorted
    slab_start = np.ones(n, bool)
    slab_start[1:] = s[1:] != s[:-1]
    cls = klass[ei]
    inside = np.zeros((n, n_classes), bool)
    for c in range(n_classes):
        d = np.where(cls == c, delta, 0)
        cs = np.cumsum(d)
        base = np.maximum.accumulate(np.where(slab_start, idx, 0))
        before = cs[base] - d[base]
        inside[:, c] = (cs - before) > 0
    # gaps: between incidence i and i+1 of the same slab
    gi = np.nonzero(~slab_start[1:])[0]  # i such that i+1 is in the same slab
    hl = yl[gi + 1] - yl[gi]
    hr = yr[gi + 1] - yr[gi]
    positive = np.maximum(hl, hr) > EPS
    kept_gap = predicate(inside[gi]) & positive
    xl_all, xr_all = xs[s], xs[s + 1]
    k = gi[kept_gap]
    t = Trapezoids(xl_all[k], xr_all[k], yl[k], yr[k], yl[k + 1], yr[k + 1], s[k], k)
    t.group = group[ei[k]]
    # vertical adjacency: consecutive positive gaps in a slab, both kept
    pg = gi[positive]
    pk = kept_gap[positive]
    same_slab = s[pg[1:]] == s[pg[:-1]]
    both = same_slab & pk[1:] & pk[:-1]
    gap_to_trap = -np.ones(n, int)
    gap_to_trap[k] = np.arange(len(k))
    va = gap_to_trap[pg[:-1][both]]
    vb = gap_to_trap[pg[1:][both]]
    # horizontal adjacency across slab boundaries
    ha, hb = _horizontal_pairs(t)
    t.pairs = (np.vstack([va, vb]), np.vstack([ha, hb]))
    t.edge_info = (s, yl, yr, positive, kept_gap, gi, xs, ei)
    return t


def _split_crossings(xa, ya, xb, yb, xs, inc):
    """Cut slabs at edge crossings until no two edges cross inside a slab.

    Only slabs where two neighbouring edges swap order are cut; their edges
    are re-interpolated and re-checked, the other slabs are left as they are.
    """
    ei, s, yl, yr = inc
    order = np.lexsort((yl, (yl + yr) / 2, s))
    ei, s, yl, yr = ei[order], s[order], yl[order], yr[order]
    check = np.ones(len(ei), bool)  # incidences whose slab must be (re)checked
    while True:  # ends: every round cuts strictly inside a slab, or finds no crossing to cut at
        same = (s[1:] == s[:-1]) & check[1:]
        bad = same & ((yl[:-1] > yl[1:] + EPS) | (yr[:-1] > yr[1:] + EPS))
        if not bad.any():
            break
        i = np.nonzero(bad)[0]
        a, b = ei[i], ei[i + 1]
        x_new = _cross_x(xa[a], ya[a], xb[a], yb[a], xa[b], ya[b], xb[b], yb[b])
        lo, hi = xs[s[i]], xs[s[i] + 1]
        ok = np.isfinite(x_new) & (x_new > lo) & (x_new < hi)
        if not ok.any():
            break
        new_xs, place, _ = _slabs(xs, x_new[ok], np.arange(len(xs)), s[i[ok]])
        # each old slab maps to a run of new slabs; unaffected slabs map to one
        first, last = place[:-1], place[1:]
        cnt = (last - first)[s]
        rep = np.repeat(np.arange(len(ei)), cnt)
        offs = np.repeat(np.cumsum(cnt) - cnt, cnt)
        ns = first[s][rep] + (np.arange(len(rep)) - offs)
        split = cnt[rep] > 1
        e2 = ei[rep]
        yl2, yr2 = yl[rep].copy(), yr[rep].copy()
        if split.any():
            es = e2[split]
            yl2[split] = _interp(xa[es], ya[es], xb[es], yb[es], new_xs[ns[split]])
            yr2[split] = _interp(xa[es], ya[es], xb[es], yb[es], new_xs[ns[split] + 1])
        xs, ei, s, yl, yr = new_xs, e2, ns, yl2, yr2
        order = np.lexsort((yl, (yl + yr) / 2, s))
        ei, s, yl, yr, split = ei[order], s[order], yl[order], yr[order], split[order]
        check = split
    return xs, (ei, s, yl, yr)


def between(edges: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Edges cut to a range of x; vertical ones stay as they are."""
    x1, y1, x2, y2 = edges.T
    slanted = x1 != x2
    out = edges.copy()
    for k in (0, 2):
        x = np.clip(edges[:, k], left, right)
        cut = slanted & (x != edges[:, k])
        swap = x1[cut] > x2[cut]
        ends = [np.where(swap, q[cut], p[cut]) for p, q in ((x1, x2), (y1, y2), (x2, x1), (y2, y1))]
        out[cut, k], out[cut, k + 1] = x[cut], _interp(*ends, x[cut])
    return out


def _slabs(xa, xb, a_in, b_in=None):
    """Distinct x in the order of what they are in, and the places of both inputs among them."""
    x, within = np.concatenate([xa, xb]), np.concatenate([a_in, a_in if b_in is None else b_in])
    order = np.lexsort((x, within))
    x, within = x[order], within[order]
    new = np.ones(len(x), bool)
    new[1:] = (x[1:] != x[:-1]) | (within[1:] != within[:-1])
    place = np.empty(len(x), np.int64)
    place[order] = np.cumsum(new) - 1
    return x[new], place[:len(xa)], place[len(xa):]


def _incidences(xa, ya, xb, yb, xs, i0, i1):
    if len(xa) == 0:
        return None
    cnt = i1 - i0
    total = int(cnt.sum())
    if total == 0:
        return None
    ei = np.repeat(np.arange(len(xa)), cnt)
    offs = np.repeat(np.cumsum(cnt) - cnt, cnt)
    s = i0[ei] + (np.arange(total) - offs)
    yl = _interp(xa[ei], ya[ei], xb[ei], yb[ei], xs[s])
    yr = _interp(xa[ei], ya[ei], xb[ei], yb[ei], xs[s + 1])
    return ei, s, yl, yr


def _cross_x(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2):
    ma = (ay2 - ay1) / (ax2 - ax1)
    mb = (by2 - by1) / (bx2 - bx1)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = (by1 - ay1 + ma * ax1 - mb * bx1) / (ma - mb)
    return x


def _horizontal_pairs(t: Trapezoids):
    n = len(t)
    if n == 0:
        return np.empty(0, int), np.empty(0, int)
    R = np.nonzero(t.yrt - t.yrb > EPS)[0]
    L = np.nonzero(t.ylt - t.ylb > EPS)[0]
    if len(R) == 0 or len(L) == 0:
        return np.empty(0, int), np.empty(0, int)
    rb_bound = t.slab[R] + 1
    lb_bound = t.slab[L]
    vals = np.concatenate([t.yrb[R], t.yrt[R], t.ylb[L], t.ylt[L]])
    uniq, inv = np.unique(vals, return_inverse=True)
    K = len(uniq) + 1
    nR, nL = len(R), len(L)
    r_lo, r_hi = inv[:nR], inv[nR:2 * nR]
    l_lo, l_hi = inv[2 * nR:2 * nR + nL], inv[2 * nR + nL:]
    key_rb = rb_bound.astype(np.int64) * K + r_lo
    order = np.argsort(key_rb, kind="stable")
    R, key_rb = R[order], key_rb[order]
    key_rt = (rb_bound[order].astype(np.int64) * K + r_hi[order])
    q_lo = lb_bound.astype(np.int64) * K + l_lo
    q_hi = lb_bound.astype(np.int64) * K + l_hi
    lo = np.searchsorted(key_rt, q_lo, side="right")
    hi = np.searchsorted(key_rb, q_hi, side="left")
    cnt = np.maximum(hi - lo, 0)
    li = np.repeat(np.arange(nL), cnt)
    offs = np.repeat(np.cumsum(cnt) - cnt, cnt)
    ri = lo[li] + (np.arange(int(cnt.sum())) - offs)
    return R[ri], L[li]


# ----------------------------------------------------------------- measures

def pieces(t: Trapezoids):
    """Per connected piece: (area_km2, planar area, cx, cy, west x, south y at west), sorted."""
    if len(t) == 0:
        return [], np.empty(0, int)
    comp = t.components(*t.pairs)
    nc = comp.max() + 1
    a = t.areas_km2()
    pa, mx, my = t.planar()
    area = np.bincount(comp, a, nc)
    parea = np.bincount(comp, pa, nc)
    cx = np.bincount(comp, mx, nc) / np.where(parea > 0, parea, np.nan)
    cy = np.bincount(comp, my, nc) / np.where(parea > 0, parea, np.nan)
    west = np.full(nc, np.inf)
    np.minimum.at(west, comp, t.xl)
    at_west = t.xl == west[comp]
    south = np.full(nc, np.inf)
    np.minimum.at(south, comp[at_west], t.ylb[at_west])
    order = np.lexsort((south, west))
    rank = np.empty(nc, int)
    rank[order] = np.arange(nc)
    out = [(float(area[c]), float(parea[c]), float(cx[c]), float(cy[c])) for c in order]
    return out, rank[comp]


# ----------------------------------------------------------------- ring tracing

def trace(t: Trapezoids, piece_of=None):
    """Boundary rings of the kept region, grouped into polygons per piece.

    Returns a list (ordered by piece) of polygons: each a list of closed rings
    [(xs, ys), ...], shell first (counter-clockwise), then holes (clockwise).
    """
    if len(t) == 0 or t.edge_info is None:
        return []
    return _link(boundary(t), piece_of if piece_of is not None else t.components(*t.pairs))


def boundary(t: Trapezoids) -> np.ndarray:
    """Edges of the kept region, inside to the left: x and y of both ends, the trapezoid each belongs to
    and the number of the edge it is a stretch of (-1 for vertical ones)."""
    s, yl, yr, positive, kept_gap, gi, xs, ei = t.edge_info
    n_inc = len(s)
    # state of the positive-height gap above each incidence (-1 none/zero, 0 out, 1 in)
    above = np.full(n_inc, -1)
    above[gi[positive]] = kept_gap[positive].astype(int)
    gap_owner = -np.ones(n_inc, int)
    gap_owner[t.gap_rank] = np.arange(len(t))
    last_in_slab = np.ones(n_inc, bool)
    last_in_slab[:-1] = s[1:] != s[:-1]
    top = (above >= 0) | last_in_slab
    segs = []
    # walk incidences per slab; track state of the last positive gap below
    tops = np.nonzero(top)[0]
    prev_state = np.zeros(len(tops), int)
    prev_owner = -np.ones(len(tops), int)
    slab_of = s[tops]
    new_slab = np.ones(len(tops), bool)
    new_slab[1:] = slab_of[1:] != slab_of[:-1]
    st_above = np.where(last_in_slab[tops], 0, np.maximum(above[tops], 0))
    own_above = np.where(last_in_slab[tops], -1, gap_owner[tops])
    prev_state[1:] = st_above[:-1]
    prev_owner[1:] = own_above[:-1]
    prev_state[new_slab] = 0
    prev_owner[new_slab] = -1
    xl, xr = xs[slab_of], xs[slab_of + 1]
    up = (st_above == 1) & (prev_state == 0)     # region above: walk west -> east
    dn = (st_above == 0) & (prev_state == 1)     # region below: walk east -> west
    for mask, fwd, own in ((up, True, own_above), (dn, False, prev_owner)):
        ii = np.nonzero(mask)[0]
        i = tops[ii]
        if fwd:
            segs.append(np.column_stack([xl[ii], yl[i], xr[ii], yr[i], own[ii], ei[i]]))
        else:
            segs.append(np.column_stack([xr[ii], yr[i], xl[ii], yl[i], own[ii], ei[i]]))
    # vertical pieces at slab boundaries
    upright = _vertical_segments(t)
    segs.append(np.column_stack([upright, np.full(len(upright), -1.0)]))
    return np.vstack(segs)


def whole_edges(seg: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Edges from ``boundary`` with the stretches of one straight edge joined again; ``group`` as in ``overlay``.

    Slabs cut every edge at the vertices of all others, so an outline of n vertices can have n * n
    stretches. Points where other edges meet stay, because rings may part there.
    """
    if not len(seg):
        return seg
    ends = np.round(np.vstack([seg[:, :2], seg[:, 2:4]]) * SNAP).astype(np.int64)
    ids, points = _vertex_ids(ends if group is None else np.column_stack([ends, np.tile(group, 2)]))
    a, b = ids[:len(seg)], ids[len(seg):]
    long = a != b
    seg, a, b = seg[long], a[long], b[long]
    passed = (np.bincount(a, minlength=len(points)) == 1) & (np.bincount(b, minlength=len(points)) == 1)
    begins = np.zeros(len(points), np.int64)
    begins[a] = np.arange(len(seg))
    after = begins[b]
    joined = passed[b] & (seg[:, 5] >= 0) & (seg[after, 5] == seg[:, 5])
    last = np.where(joined, after, np.arange(len(seg)))
    while not np.array_equal(further := last[last], last):
        last = further
    first = np.ones(len(seg), bool)
    first[after[joined]] = False
    out = seg[first]
    out[:, 2:4] = seg[last[first], 2:4]
    return out


def _vertical_segments(t: Trapezoids):
    n = len(t)
    if n == 0:
        return np.empty((0, 5))
    ev_b, ev_y, ev_dl, ev_dr, ev_own = [], [], [], [], []
    idx = np.arange(n)
    L = t.ylt - t.ylb > EPS
    R = t.yrt - t.yrb > EPS
    # left sides of trapezoids in slab b lie on boundary b; right sides on b + 1
    for sel, bnd, lo, hi, dl, dr in ((L, t.slab, t.ylb, t.ylt, 1, 0), (R, t.slab + 1, t.yrb, t.yrt, 0, 1)):
        ev_b += [bnd[sel], bnd[sel]]
        ev_y += [lo[sel], hi[sel]]
        ev_dl += [np.full(sel.sum(), dl), np.full(sel.sum(), -dl)]
        ev_dr += [np.full(sel.sum(), dr), np.full(sel.sum(), -dr)]
        ev_own += [idx[sel], idx[sel]]
    b = np.concatenate(ev_b)
    y = np.concatenate(ev_y)
    dl = np.concatenate(ev_dl)
    dr = np.concatenate(ev_dr)
    own = np.concatenate(ev_own)
    o = np.lexsort((y, b))
    b, y, dl, dr, own = b[o], y[o], dl[o], dr[o], own[o]
    cl, cr = np.cumsum(dl), np.cumsum(dr)
    nxt_same = np.zeros(len(b), bool)
    nxt_same[:-1] = (b[1:] == b[:-1]) & (y[1:] > y[:-1])
    i = np.nonzero(nxt_same)[0]
    inl, inr = cl[i] > 0, cr[i] > 0
    # owner: the trapezoid whose side covers this stretch (last opened on that side)
    last_l = _last_open(own, dl)
    last_r = _last_open(own, dr)
    xs = t.edge_info[6]
    x = xs[b[i]]
    east = inl & ~inr   # region to the east: walk south
    west = inr & ~inl   # region to the west: walk north
    out = []
    if east.any():
        j = i[east]
        out.append(np.column_stack([x[east], y[j + 1], x[east], y[j], last_l[j]]))
    if west.any():
        j = i[west]
        out.append(np.column_stack([x[west], y[j], x[west], y[j + 1], last_r[j]]))
    return np.vstack(out) if out else np.empty((0, 5))


def _last_open(own, d):
    """For each event, the owner of the most recent opening event on that side."""
    opened = np.where(d > 0, own, -1)
    idx = np.where(d > 0, np.arange(len(d)), 0)
    last = np.maximum.accumulate(idx)
    res = opened[last]
    return res


def _vertex_ids(pts: np.ndarray):
    """Integer id per snapped point (lexsort, no row-wise unique)."""
    order = np.lexsort(pts.T[::-1])
    sp = pts[order]
    new = np.ones(len(sp), bool)
    new[1:] = (sp[1:] != sp[:-1]).any(axis=1)
    ids_sorted = np.cumsum(new) - 1
    ids = np.empty(len(pts), np.int64)
    ids[order] = ids_sorted
    return ids, sp[new]


def _successors(a, b, coords):
    """Next segment after each segment: the only way on, or the leftmost turn at a branch."""
    n = len(a)
    order = np.argsort(a, kind="stable")
    nv = len(coords)
    starts = np.searchsorted(a[order], np.arange(nv))
    ends = np.searchsorted(a[order], np.arange(nv), side="right")
    deg = ends - starts
    succ = np.full(n, -1, np.int64)
    single = deg[b] == 1
    succ[single] = order[starts[b[single]]]
    multi = np.nonzero(~single & (deg[b] > 1))[0]
    taken = np.zeros(n, bool)
    taken[succ[single]] = True
    for i in multi:
        v = b[i]
        din = coords[v] - coords[a[i]]
        best, best_ang = -1, -np.inf
        for k in range(starts[v], ends[v]):
            c = order[k]
            if taken[c]:
                continue
            dout = coords[b[c]] - coords[v]
            ang = math.atan2(din[0] * dout[1] - din[1] * dout[0], din[0] * dout[0] + din[1] * dout[1])
            if ang > best_ang:
                best, best_ang = c, ang
        if best >= 0:
            succ[i] = best
            taken[best] = True
    return succ


def _cycles(succ: np.ndarray):
    """Split a successor map into its cycles, each in walking order (pointer jumping)."""
    n = len(succ)
    ok = succ >= 0
    nxt = np.where(ok, succ, np.arange(n))
    lab = np.arange(n)
    p = nxt.copy()
    for _ in range(int(np.ceil(np.log2(max(n, 2)))) + 1):
        lab = np.minimum(lab, lab[p])
        p = p[p]
    head = lab == np.arange(n)
    # steps from each segment forward to its cycle head
    d = np.where(head[nxt], 1, 1).astype(np.int64)
    ptr = np.where(head[nxt], -1, nxt)
    for _ in range(int(np.ceil(np.log2(max(n, 2)))) + 1):
        live = ptr >= 0
        if not live.any():
            break
        idx = np.nonzero(live)[0]
        tgt = ptr[idx]
        d[idx] += d[tgt]
        ptr[idx] = ptr[tgt]
    d = np.where(head, 0, d)
    order = np.lexsort((-d, lab))
    lab_sorted = lab[order]
    cuts = np.nonzero(lab_sorted[1:] != lab_sorted[:-1])[0] + 1
    groups = np.split(order, cuts)
    # within a cycle: head first, then decreasing distance to the head
    out = []
    for g in groups:
        h = g[d[g] == 0]
        rest = g[d[g] != 0]
        out.append(np.concatenate([h, rest]))
    return out


def _link(seg: np.ndarray, comp: np.ndarray):
    if len(seg) == 0:
        return []
    p0 = np.round(seg[:, :2] * SNAP).astype(np.int64)
    p1 = np.round(seg[:, 2:4] * SNAP).astype(np.int64)
    ids, uniq = _vertex_ids(np.vstack([p0, p1]))
    a, b = ids[:len(seg)], ids[len(seg):]
    keep = a != b
    seg, a, b = seg[keep], a[keep], b[keep]
    coords = uniq.astype(float) / SNAP
    succ = _successors(a, b, coords)
    rings = []
    for members in _cycles(succ):
        if len(members) >= 3:
            rings.append((a[members], int(seg[members[0], 4])))
    polys: dict[int, list] = {}
    for ring, owner in rings:
        pts = _drop_collinear(coords[ring])
        if len(pts) < 3:
            continue
        xs_, ys_ = pts[:, 0], pts[:, 1]
        sa = 0.5 * np.sum(xs_ * np.roll(ys_, -1) - np.roll(xs_, -1) * ys_)
        c = int(comp[owner]) if owner >= 0 else -1
        polys.setdefault(c, []).append((sa, np.append(xs_, xs_[0]), np.append(ys_, ys_[0])))
    out = []
    for c in sorted(polys):
        rs = polys[c]
        shells = [r for r in rs if r[0] > 0]
        holes = [r for r in rs if r[0] <= 0]
        shells.sort(key=lambda r: -r[0])
        if not shells:
            continue
        out.append([(shells[0][1], shells[0][2])] + [(h[1], h[2]) for h in holes])
        for extra in shells[1:]:
            out.append([(extra[1], extra[2])])
    return out


def link_rings(seg: np.ndarray) -> list[list[np.ndarray]]:
    """Polygons of one connected piece from its edges: closed rings of vertices, shell first.

    Vertices nearer than a snapping step are one; their coordinates stay as they are. Rings begin at their
    westernmost vertex, whatever the order of the edges.
    """
    points = np.vstack([seg[:, :2], seg[:, 2:4]])
    ids, _ = _vertex_ids(np.round(points * SNAP).astype(np.int64))
    coords = np.empty((ids.max() + 1, 2))
    coords[ids] = points
    a, b = ids[:len(seg)], ids[len(seg):]
    a, b = a[a != b], b[a != b]
    shells, holes = [], []
    for members in _cycles(_successors(a, b, coords)):
        ring = _without_straight(coords[a[members]])
        if len(ring) > 2:
            x, y = (ring - ring[0]).T
            area = np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y) / 2
            ring = np.roll(ring, -np.lexsort((y if area > 0 else -y, x))[0], axis=0)
            (shells if area > 0 else holes).append((abs(area), np.vstack([ring, ring[:1]])))
    shells.sort(key=lambda r: -r[0])
    holes.sort(key=lambda r: tuple(r[1][0]))
    rings = [[ring] for _, ring in shells]
    if rings:
        rings[0] += [ring for _, ring in holes]
    return rings


def _without_straight(ring: np.ndarray, near: float = 1e-11) -> np.ndarray:
    """Ring without the vertices on the line between their neighbours; never two neighbours in one pass."""
    while len(ring) > 2:
        before, after = np.roll(ring, 1, axis=0), np.roll(ring, -1, axis=0)
        way, off = after - before, ring - before
        length = np.hypot(way[:, 0], way[:, 1])
        straight = np.abs(way[:, 0] * off[:, 1] - way[:, 1] * off[:, 0]) <= near * length
        place = np.arange(len(ring))
        last = np.maximum.accumulate(np.where(straight, -1, place))
        drop = straight & ((place - last) % 2 == 1)
        if straight[0] and straight[-1]:
            drop[-1] &= not drop[0]
        if not drop.any():
            if straight.any():
                drop[np.flatnonzero(straight)[0]] = True
            else:
                return ring
        ring = ring[~drop]
    return ring


def _drop_collinear(p: np.ndarray) -> np.ndarray:
    for _ in range(3):
        if len(p) < 3:
            return p
        prev = np.roll(p, 1, axis=0)
        nxt = np.roll(p, -1, axis=0)
        cr = (p[:, 0] - prev[:, 0]) * (nxt[:, 1] - p[:, 1]) - (p[:, 1] - prev[:, 1]) * (nxt[:, 0] - p[:, 0])
        scale = np.hypot(p[:, 0] - prev[:, 0], p[:, 1] - prev[:, 1]) * np.hypot(nxt[:, 0] - p[:, 0],
                                                                               nxt[:, 1] - p[:, 1])
        keep = np.abs(cr) > 1e-12 * np.maximum(scale, 1e-300)
        if keep.all():
            return p
        p = p[keep]
    return p


# ----------------------------------------------------------------- predicates

def union_of(klass: int = 0):
    return lambda ins: ins[:, klass]


def intersection_of(*classes: int):
    return lambda ins: np.logical_and.reduce([ins[:, c] for c in classes])


# ----------------------------------------------------------------- tile clipping

def clip_ring_to_box(xs: np.ndarray, ys: np.ndarray, x0: float, y0: float, x1: float, y1: float):
    """Sutherland-Hodgman clip of a closed ring to a rectangle.

    The clipped ring keeps the even-odd fill of the original inside the box;
    stretches outside collapse onto the box border (degenerate edges there are
    harmless for the slab decomposition).
    """
    px, py = np.asarray(xs, float), np.asarray(ys, float)
    if len(px) and px[0] == px[-1] and py[0] == py[-1]:
        px, py = px[:-1], py[:-1]
    for axis, bound, keep_ge in ((0, x0, True), (0, x1, False), (1, y0, True), (1, y1, False)):
        if len(px) == 0:
            break
        v = px if axis == 0 else py
        inside = v >= bound if keep_ge else v <= bound
        if inside.all():
            continue
        if not inside.any():
            return np.empty(0), np.empty(0)
        nx, ny = np.roll(px, -1), np.roll(py, -1)
        nv = nx if axis == 0 else ny
        nin = np.roll(inside, -1)
        cross = inside != nin
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (bound - v) / (nv - v)
            ix = np.where(axis == 0, bound, px + t * (nx - px))
            iy = np.where(axis == 1, bound, py + t * (ny - py))
        # for each vertex emit: itself if inside, then the crossing if the edge crosses
        cnt = inside.astype(int) + cross.astype(int)
        tot = int(cnt.sum())
        outx, outy = np.empty(tot), np.empty(tot)
        pos = np.cumsum(cnt) - cnt
        ins_idx = np.nonzero(inside)[0]
        outx[pos[ins_idx]], outy[pos[ins_idx]] = px[ins_idx], py[ins_idx]
        cr_idx = np.nonzero(cross)[0]
        off = pos[cr_idx] + inside[cr_idx].astype(int)
        outx[off], outy[off] = ix[cr_idx], iy[cr_idx]
        px, py = outx, outy
    if len(px) < 3:
        return np.empty(0), np.empty(0)
    return np.append(px, px[0]), np.append(py, py[0])
