"""Least squares with indicator effects, absorbed unit effects and HC robust errors.

The data never leaves Spark: a first pass sums X'X, X'y and y'y (per unit
with numpy, then per partition), the k x k systems (k is a few dozen at most)
are solved on the driver, and a second pass sums residuals and the robust
"meat" for the coefficient of interest. Unit (vessel) effects are absorbed by
subtracting unit means (Frisch-Waugh-Lovell), so their number never enters k;
the leverage adds the absorbed part back as 1/n_unit (MacKinnon and White,
1985).

Columns enter in formula order; a column that is a linear combination of
earlier ones is dropped and counted, as R's ``lm`` does. Unit indicators come
last, so they give way. Which ones is found without building them: a
combination of the other columns that is constant within every unit takes the
place of one unit, and the few units concerned fix the coefficients.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidewater.operators.groups import map_groups
from tidewater.session import saved

ALIAS_TOL = 1e-9


def normal_p_value(t: float | None) -> float | None:
    if t is None or math.isnan(t):
        return None
    return math.erfc(abs(t) / math.sqrt(2.0))


def stars(p: float | None) -> str:
    if p is None:
        return ""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""


# ------------------------------------------------------------------ nested models, two passes

def _design(pdf, levels_m, levels_y):
    """Raw design (intercept, post, month and year indicators) of one unit's rows."""
    n = len(pdf)
    cols = [np.ones(n), pdf["post"].to_numpy(float)]
    m = pdf["month"].astype(str).to_numpy()
    y = pdf["year"].astype(str).to_numpy()
    cols += [(m == lv).astype(float) for lv in levels_m[1:]]
    cols += [(y == lv).astype(float) for lv in levels_y[1:]]
    return np.column_stack(cols)


def nested_effect_models(panel: DataFrame, unit: str = "mmsi", y: str = "hours", hc: str = "HC2"):
    """Four nested fits of ``y`` on post: +month, +year, +unit effects (absorbed). Two Spark passes.

    Each pass groups the panel by unit (a unit has at most one row per month)
    and returns per-unit partial sums computed with numpy; partial sums are
    added per partition and only k x k matrices reach the driver.
    """
    data = panel.select(F.col(unit).alias("u"), "year", "month", F.col(y).cast("double").alias("y"),
                        F.col("post").cast("double").alias("post"))
    data = data.persist()
    ym = data.select("year", "month").distinct().collect()
    levels_m = sorted({str(r["month"]) for r in ym})
    levels_y = sorted({str(r["year"]) for r in ym})
    k = 2 + max(len(levels_m) - 1, 0) + max(len(levels_y) - 1, 0)
    n_m = max(len(levels_m) - 1, 0)
    models = [list(range(2)), list(range(2 + n_m)), list(range(k))]
    size = k * k + k
    schema = "v array<double>"
    vec = StructType([StructField("v", ArrayType(DoubleType()))])

    def pass1(key, pdf: pd.DataFrame):
        X = _design(pdf, levels_m, levels_y)
        yy = pdf["y"].to_numpy(float)
        Xd = X - X.mean(axis=0)
        yd = yy - yy.mean()
        v = np.concatenate([(X.T @ X).ravel(), X.T @ yy, (Xd.T @ Xd).ravel(), Xd.T @ yd,
                             [len(yy), yy.sum(), (yy * yy).sum()]])
        return [{"v": v.tolist()}]

    def add_up(batches):
        acc = None
        for b in batches:
            for v in b["v"]:
                acc = np.asarray(v) if acc is None else acc + np.asarray(v)
        if acc is not None:
            yield pd.DataFrame({"v": [acc]})

    def total(df):
        rows = df.mapInPandas(add_up, schema).collect()
        return np.sum([np.asarray(r["v"]) for r in rows], axis=0)

    s1 = total(map_groups(data, ["u"], pass1, vec))
    G, b = s1[:k * k].reshape(k, k), s1[k * k:size]
    Gd, bd = s1[size:size + k * k].reshape(k, k), s1[size + k * k:2 * size]
    n, sy, syy = s1[2 * size:]
    fits = []
    for cols in models:
        kept = _aliased_order(G, cols)
        inverse = np.linalg.inv(G[np.ix_(kept, kept)])
        fits.append((kept, inverse @ b[kept], inverse, len(cols) - len(kept)))
    kept = fits[-1][0]
    inverse, free = _inverse_and_null(Gd[np.ix_(kept, kept)], np.diag(G)[kept])
    beta = inverse @ bd[kept]
    # one free direction is the intercept, which the first unit's missing indicator settles
    base = _base_units(_unit_means(data, levels_m, levels_y, kept), free) if free.shape[1] > 1 else []
    post = (np.array(kept) == 1).astype(float)
    of_units = post @ free @ np.linalg.inv(np.array([z @ free for *_, z in base])) if base else np.zeros(0)
    weights = (post - of_units @ np.array([z for *_, z in base]) if base else post) @ inverse
    unit_weight = {u: q / n_u for (u, n_u, *_), q in zip(base, of_units)}
    estimates = [float(f[1][f[0].index(1)]) if 1 in f[0] else None for f in fits]
    estimates.append(float(weights @ bd[kept] + sum(q * y_u for (_, _, y_u, _), q in zip(base, of_units))) if 1 in kept else None)
    fits.append((kept, beta, inverse, k - len(kept) + free.shape[1] - 1))

    def pass2(key, pdf: pd.DataFrame):
        X = _design(pdf, levels_m, levels_y)
        yy = pdf["y"].to_numpy(float)
        out = []
        for i, (kept, beta, inverse, _) in enumerate(fits):
            Z, left = X[:, kept], yy
            h = 0.0
            if i == 3:
                Z, left, h = Z - Z.mean(axis=0), yy - yy.mean(), 1.0 / len(yy)
            e = left - Z @ beta
            h = h + np.einsum("ij,jk,ik->i", Z, inverse, Z)
            c = Z @ weights + unit_weight.get(key["u"], 0.0) if i == 3 else Z @ inverse[kept.index(1)] if 1 in kept else np.zeros(len(yy))
            if hc == "HC2":
                w = np.where(h < 1 - 1e-10, e * e / np.maximum(1 - h, 1e-300), 0.0)
            elif hc == "HC3":
                w = np.where(h < 1 - 1e-10, e * e / np.maximum(1 - h, 1e-300) ** 2, 0.0)
            else:
                w = e * e
            out += [float((e * e).sum()), float((c * c * w).sum())]
        return [{"v": out}]

    s2 = total(map_groups(data, ["u"], pass2, vec))
    data.unpersist()
    tss = syy - sy * sy / n
    results = []
    for i, ((kept, _, _, dropped), est) in enumerate(zip(fits, estimates)):
        rss, meat = s2[2 * i], s2[2 * i + 1]
        if hc == "HC1":
            meat = meat * n / max(n - len(kept), 1)
        se = math.sqrt(meat) if est is not None and meat >= 0 else None
        r2 = float(1 - rss / tss) if tss else None
        results.append((est, None if se is None else float(se), int(n), r2, dropped))
    return results


def _inverse_and_null(within: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generalised inverse of the cross products within units, and the combinations of columns that are constant within every unit."""
    root = np.sqrt(scale)
    values, vectors = np.linalg.eigh(within / np.outer(root, root))
    vectors = vectors / root[:, None]
    known = values > ALIAS_TOL * max(values.max(), 1.0)
    return (vectors[:, known] / values[known]) @ vectors[:, known].T, vectors[:, ~known]


def _unit_means(data: DataFrame, levels_m: list[str], levels_y: list[str], kept: list[int]) -> DataFrame:
    """(u, n, y, z): rows of every unit and the means of its hours and of its kept columns."""
    def means(key, pdf):
        return [{"u": key["u"], "n": len(pdf), "y": float(pdf["y"].mean()),
                 "z": _design(pdf, levels_m, levels_y).mean(axis=0)[kept].tolist()}]

    schema = StructType([data.schema["u"], *StructType.fromDDL("n long, y double, z array<double>").fields])
    return saved(map_groups(data, ["u"], means, schema), "unit_means")


def _base_units(units: DataFrame, free: np.ndarray) -> list[tuple]:
    """Units whose indicators are left out: the first, and those that the other columns can stand in for.

    Units are ordered by their names as text. Going from the last one down, a unit's indicator gives way
    if a free combination is zero for the first unit and all later ones but not for this one. Returns
    (unit, rows, mean hours, mean columns) of each; every task offers one unit in each pass.
    """
    found, span = [], np.zeros((free.shape[1], 0))
    while len(found) < free.shape[1]:
        first = not found

        def offer(batches, span=span, first=first):
            best = None
            for pdf in batches:
                g = np.array(pdf["z"].tolist(), float).reshape(len(pdf), -1) @ free
                apart = np.linalg.norm(g - g @ span @ span.T, axis=1) > 1e-7 * np.maximum(np.linalg.norm(g, axis=1), 1e-300)
                pdf = pdf[apart].assign(name=pdf["u"][apart].astype(str))
                part = pdf.sort_values("name", ascending=first).head(1)
                best = part if best is None or not len(best) else pd.concat([best, part]).sort_values("name", ascending=first).head(1)
            if best is not None and len(best):
                yield best.drop(columns="name")

        offers = sorted(units.mapInPandas(offer, units.schema).collect(), key=lambda r: str(r["u"]), reverse=not first)
        unit = offers[0]
        z = np.array(unit["z"])
        found.append((unit["u"], unit["n"], unit["y"], z))
        span = np.linalg.qr(np.column_stack([z_u @ free for *_, z_u in found]))[0]
    return found


def _aliased_order(G, cols):
    """Columns of ``cols`` kept in order, dropping any that is a combination of earlier ones."""
    kept = []
    for j in cols:
        gjj = G[j, j]
        if gjj <= 0:
            continue
        if kept:
            K = np.array(kept)
            sol = np.linalg.lstsq(G[np.ix_(K, K)], G[K, j], rcond=None)[0]
            resid = gjj - G[j, K] @ sol
        else:
            resid = gjj
        if resid > ALIAS_TOL * gjj:
            kept.append(j)
    return kept
