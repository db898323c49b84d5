"""Shapefile sets (.shp, .shx, .dbf, optional .prj) as a Spark data source.

Format: ESRI Shapefile Technical Description (1998) and the dBASE III table
layout. The reader is a Python ``DataSource``: the driver only reads the small
file headers (field list, record count); each partition is a range of record
numbers, located in the ``.shp`` through the ``.shx`` offsets, so one large
layer is read by many tasks. A folder may hold several sets (for example one
per writer task); every set contributes its own partitions.

Rows carry ``fid`` (record order within the set, plus the set's offset), the
attribute columns with lower snake-case names, and ``geom`` in the feature
struct: polygons > rings > vertices, ring 0 the shell, holes assigned to the
shell that contains them. Files are read with Python I/O, so they must be on
a file system the workers mount.
"""

from __future__ import annotations

import codecs
import glob
import os
import re
import struct

import numpy as np
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RECORDS_PER_PARTITION = 5000

# "I" stands for a number without decimals
_DBF_TYPES = {"C": "string", "I": "bigint", "N": "double", "F": "double", "D": "string", "L": "boolean"}
LONGEST_TEXT = 65535


def _snake(name: str) -> str:
    n = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", n).strip("_").lower() or "x"


def dbf_fields(path: str):
    """(name, type char, length) of each field, header length, record length, record count.

    A text field of over 255 bytes has the high byte of its length in the place of the decimals.
    """
    with open(path, "rb") as f:
        head = f.read(32)
        n_rec, head_len, rec_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            d = f.read(32)
            if not d or d[0] == 0x0D:
                break
            name = d[:11].split(b"\x00")[0].decode("latin-1")
            kind = chr(d[11])
            if kind == "C":
                fields.append((name, kind, d[16] + 256 * d[17]))
            else:
                fields.append((name, "I" if kind == "N" and not d[17] and d[16] <= 20 else kind, d[16]))
    return fields, head_len, rec_len, n_rec


def _sets(path: str) -> list[str]:
    if path.endswith(".shp"):
        return [path[:-4]]
    return sorted(p[:-4] for p in glob.glob(os.path.join(path, "**", "*.shp"), recursive=True))


def _ring_area2(xs, ys):
    return float(np.sum(xs[:-1] * ys[1:] - xs[1:] * ys[:-1]))


def _inside(x, y, xs, ys) -> bool:
    x1, y1, x2, y2 = xs[:-1], ys[:-1], xs[1:], ys[1:]
    straddle = (y1 > y) != (y2 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return bool(np.count_nonzero(straddle & (x < xc)) % 2)


def polygon_parts(rings):
    """Group shapefile rings (shells clockwise, holes counter-clockwise) into polygons."""
    shells, holes = [], []
    for xs, ys in rings:
        (shells if _ring_area2(xs, ys) <= 0 else holes).append((xs, ys))
    if not shells:  # counter-clockwise only: treat every ring as a shell
        shells, holes = holes, []
    polys = [[s] for s in shells]
    for h in holes:
        target = 0
        for i, (sx, sy) in enumerate(shells):
            if _inside(h[0][0], h[1][0], sx, sy):
                target = i
                break
        polys[target].append(h)
    return polys


def parse_shape(content: bytes):
    """Geometry struct value of one .shp record (None for a null shape)."""
    (stype,) = struct.unpack("<i", content[:4])
    if stype == 0:
        return None
    if stype in (1, 11, 21):
        x, y = struct.unpack("<2d", content[4:20])
        return {"kind": "POINT", "parts": [[[{"x": x, "y": y}]]]}
    if stype in (8, 18, 28):
        (n,) = struct.unpack("<i", content[36:40])
        pts = np.frombuffer(content, "<f8", 2 * n, 40).reshape(n, 2)
        return {"kind": "MULTIPOINT", "parts": [[[{"x": float(a), "y": float(b)}]] for a, b in pts]}
    if stype in (5, 15, 25, 3, 13, 23):
        n_parts, n_pts = struct.unpack("<2i", content[36:44])
        starts = list(np.frombuffer(content, "<i4", n_parts, 44)) + [n_pts]
        pts = np.frombuffer(content, "<f8", 2 * n_pts, 44 + 4 * n_parts).reshape(n_pts, 2)
        rings = [(pts[a:b, 0].copy(), pts[a:b, 1].copy()) for a, b in zip(starts[:-1], starts[1:]) if b > a]
        polys = polygon_parts(rings)
        parts = [[[{"x": float(a), "y": float(b)} for a, b in zip(xs, ys)] for xs, ys in poly] for poly in polys]
        return {"kind": "POLYGON" if len(parts) == 1 else "MULTIPOLYGON", "parts": parts}
    raise ValueError(f"unsupported shape type {stype}")


def text_encoding(base: str) -> str:
    """Encoding that the set's .cpg file names; latin-1 without one, or if it names none that is known."""
    if not os.path.exists(base + ".cpg"):
        return "latin-1"
    with open(base + ".cpg", encoding="ascii", errors="replace") as f:
        name = f.read().strip()
    try:
        return codecs.lookup(f"cp{name}" if name.isdigit() else name).name
    except LookupError:
        return "latin-1"


def _dbf_value(raw: bytes, kind: str, encoding: str):
    text = raw.decode(encoding, "replace")
    if kind == "C":
        return text.rstrip(" ")
    t = text.strip()
    if kind == "I" and t.lstrip("-").isdigit():
        return int(t)
    if kind in ("I", "N", "F"):
        try:
            number = float(t) if t and not t.startswith("*") else None
            return int(number) if number is not None and kind == "I" else number
        except ValueError:
            return None
    if kind == "L":
        return True if t in ("T", "t", "Y", "y") else False if t in ("F", "f", "N", "n") else None
    return t or None


class ShapefilePartition(InputPartition):
    def __init__(self, base: str, first: int, last: int, fid_offset: int):
        self.base, self.first, self.last, self.fid_offset = base, first, last, fid_offset


class ShapefileReader(DataSourceReader):
    def __init__(self, options: dict, fields):
        self.options = options
        self.fields = fields

    def partitions(self):
        per = int(self.options.get("recordsPerPartition", RECORDS_PER_PARTITION))
        out, offset = [], 0
        for base in _sets(self.options["path"]):
            n = (os.path.getsize(base + ".shx") - 100) // 8
            for a in range(0, n, per):
                out.append(ShapefilePartition(base, a, min(n, a + per), offset))
            offset += n
        return out

    def read(self, partition: ShapefilePartition):
        base = partition.base
        fields, head_len, rec_len, _ = dbf_fields(base + ".dbf")
        crs, encoding = None, text_encoding(base)
        if os.path.exists(base + ".prj"):
            with open(base + ".prj", encoding="latin-1") as f:
                crs = f.read().strip()
        with open(base + ".shx", "rb") as shx, open(base + ".shp", "rb") as shp, open(base + ".dbf", "rb") as dbf:
            shx.seek(100 + 8 * partition.first)
            index = np.frombuffer(shx.read(8 * (partition.last - partition.first)), ">i4").reshape(-1, 2)
            for k, (off, length) in enumerate(index):
                i = partition.first + k
                shp.seek(2 * int(off) + 8)
                geom = parse_shape(shp.read(2 * int(length)))
                dbf.seek(head_len + i * rec_len)
                rec = dbf.read(rec_len)
                pos, attrs = 1, []
                for _, kind, length_f in fields:
                    attrs.append(_dbf_value(rec[pos:pos + length_f], kind, encoding))
                    pos += length_f
                yield (partition.fid_offset + i, *attrs, geom, crs)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(path)``: a .shp file or a folder of sets."""

    @classmethod
    def name(cls):
        return "shapefile"

    def _fields(self):
        sets = _sets(self.options["path"])
        if not sets:
            raise FileNotFoundError(self.options["path"])
        fields, *_ = dbf_fields(sets[0] + ".dbf")
        return fields

    def schema(self):
        cols = ["fid bigint"]
        seen = set()
        for name, kind, _ in self._fields():
            n = _snake(name)
            while n in seen or n in ("fid", "geom", "crs"):
                n += "_1"
            seen.add(n)
            cols.append(f"{n} {_DBF_TYPES.get(kind, 'string')}")
        cols.append("geom struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>")
        cols.append("crs string")
        return ", ".join(cols)

    def reader(self, schema):
        return ShapefileReader(self.options, self._fields())


def read_shapefiles(spark, path: str, records_per_partition: int = RECORDS_PER_PARTITION):
    """Read a shapefile set, or every set in a folder, as a feature table."""
    spark.dataSource.register(ShapefileDataSource)
    return (spark.read.format("shapefile").option("recordsPerPartition", records_per_partition)
            .load(path))


# ------------------------------------------------------------------ writing

def _dbf_spec(field, rows: list[dict]) -> tuple[str, str, int]:
    """Name, type and length in bytes of a field that holds the column's values in full."""
    from pyspark.sql import types as T
    name, t = _snake(field.name), field.dataType
    if len(name.encode()) > 10:
        raise ValueError(f"a field name has ten letters at most: {name}")
    if isinstance(t, T.BooleanType):
        return name, "L", 1
    if isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
        return name, "N", 20
    if isinstance(t, (T.FloatType, T.DoubleType)):
        return name, "F", 24
    longest = max((len(str(r[field.name]).encode()) for r in rows if r[field.name] is not None), default=0)
    if longest > LONGEST_TEXT:
        raise ValueError(f"a text of {longest} bytes does not fit into field {name}")
    return name, "C", max(254, longest)


def _write_set(base: str, rows: list[dict], attr_fields, crs: str | None):
    kinds = {r["geom"]["kind"] for r in rows if r["geom"] is not None}
    stype = 5 if kinds & {"POLYGON", "MULTIPOLYGON"} else 8 if "MULTIPOINT" in kinds else 1
    recs, bbox_all = [], [np.inf, np.inf, -np.inf, -np.inf]
    for r in rows:
        g = r["geom"]
        if g is None or not g["parts"]:
            recs.append(struct.pack("<i", 0))
            continue
        if stype == 1:
            v = g["parts"][0][0][0]
            recs.append(struct.pack("<i2d", 1, v["x"], v["y"]))
            pts = np.array([[v["x"], v["y"]]])
        elif stype == 8:
            pts = np.array([[p[0][0]["x"], p[0][0]["y"]] for p in g["parts"]], float)
            recs.append(struct.pack("<i4di", 8, pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(),
                                    pts[:, 1].max(), len(pts)) + pts.astype("<f8").tobytes())
        else:
            rings = []
            for poly in g["parts"]:
                for j, ring in enumerate(poly):
                    a = np.array([[v["x"], v["y"]] for v in ring], float)
                    if len(a) and (a[0] != a[-1]).any():
                        a = np.vstack([a, a[:1]])
                    cw = _ring_area2(a[:, 0], a[:, 1]) <= 0
                    if (j == 0) != cw:  # shells clockwise, holes counter-clockwise
                        a = a[::-1]
                    rings.append(a)
            pts = np.vstack(rings)
            starts = np.cumsum([0] + [len(a) for a in rings[:-1]]).astype("<i4")
            recs.append(struct.pack("<i4d2i", 5, pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(),
                                    pts[:, 1].max(), len(rings), len(pts)) + starts.tobytes()
                        + pts.astype("<f8").tobytes())
        bbox_all = [min(bbox_all[0], pts[:, 0].min()), min(bbox_all[1], pts[:, 1].min()),
                    max(bbox_all[2], pts[:, 0].max()), max(bbox_all[3], pts[:, 1].max())]
    if not np.isfinite(bbox_all[0]):
        bbox_all = [0.0, 0.0, 0.0, 0.0]

    def header(length_words):
        return (struct.pack(">i5ii", 9994, 0, 0, 0, 0, 0, length_words) + struct.pack("<2i", 1000, stype)
                + struct.pack("<4d", *bbox_all) + struct.pack("<4d", 0, 0, 0, 0))

    body, index, offset = [], [], 50
    for i, c in enumerate(recs):
        body.append(struct.pack(">2i", i + 1, len(c) // 2) + c)
        index.append(struct.pack(">2i", offset, len(c) // 2))
        offset += 4 + len(c) // 2
    with open(base + ".shp", "wb") as f:
        f.write(header(offset))
        f.write(b"".join(body))
    with open(base + ".shx", "wb") as f:
        f.write(header(50 + 4 * len(recs)))
        f.write(b"".join(index))
    specs = [_dbf_spec(fl, rows) for fl in attr_fields]
    if sum(s[2] for s in specs) > LONGEST_TEXT - 1:
        raise ValueError("the columns are too wide for one record")
    rec_len = 1 + sum(s[2] for s in specs)
    head_len = 32 + 32 * len(specs) + 1
    with open(base + ".dbf", "wb") as f:
        f.write(struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(rows), head_len, rec_len))
        for name, kind, length in specs:
            f.write(name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4
                    + struct.pack("<H", length) + b"\x00" * 14)
        f.write(b"\x0D")
        for r in rows:
            out = [b" "]
            for fl, (_, kind, length) in zip(attr_fields, specs):
                v = r[fl.name]
                if v is None:
                    s = "*" * length if kind in "NF" else ""
                elif kind == "L":
                    s = "T" if v else "F"
                elif kind in "NF":
                    s = (str(v) if kind == "N" else repr(float(v))).rjust(length)
                else:
                    s = str(v)
                out.append(s.encode().ljust(length))
            f.write(b"".join(out))
        f.write(b"\x1A")
    with open(base + ".cpg", "w", encoding="ascii") as f:
        f.write("UTF-8")
    if crs:
        with open(base + ".prj", "w", encoding="latin-1") as f:
            f.write(crs)


def write_shapefiles(layer, out_dir: str, crs: str | None = None) -> str:
    """Write a feature table as shapefile sets, one set per task (``part-<n>``) under ``out_dir``."""
    import pyarrow as pa
    from pyspark import TaskContext

    attr_fields = [f for f in layer.schema.fields if f.name not in ("fid", "geom")]
    src = layer.orderBy("fid")

    def run(batches):
        rows = []
        for b in batches:
            rows.extend(b.to_pylist())
        if rows:
            os.makedirs(out_dir, exist_ok=True)
            _write_set(os.path.join(out_dir, f"part-{TaskContext.get().partitionId():05d}"), rows,
                       attr_fields, crs)
        yield pa.RecordBatch.from_pydict({"n": [len(rows)]})

    src.mapInArrow(run, "n long").agg({"n": "sum"}).first()
    return out_dir
