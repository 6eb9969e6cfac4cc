"""GeoTIFF output and input as distributed jobs.

Writing: blocks are hash-partitioned by scene and sorted by block position;
``mapInPandas`` streams each scene's 512 x 512 tiles into one tiled,
single-precision GeoTIFF (DEFLATE), keeping the affine transform and the
EPSG code, and writes the tile index last.  A task holds one Arrow batch at a
time, not a whole scene, and each file goes to a temporary name and is
renamed into place when complete.

Reading: ``binaryFile`` loads each image (one file per row) and
``mapInPandas`` decodes it into blocks and one georeferencing row.  The
decoder covers baseline tiled or stripped TIFFs with no compression or
DEFLATE and integer or float samples.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdure.session import broadcast_if_small, mounted_path, ship_package

NODATA = -9999.0
GEOGRAPHIC = 4326
TILE = 512

_SHORT, _LONG, _DOUBLE, _ASCII = 3, 4, 12, 2

WRITE_STATUS = T.StructType([T.StructField("scene_id", T.StringType()), T.StructField("path", T.StringType()),
                             T.StructField("tiles", T.IntegerType()), T.StructField("bytes", T.LongType())])


def _ifd(entries, data_start):
    """Encode an IFD: entries are (tag, type, values); returns (ifd bytes, trailing data bytes)."""
    sizes = {_SHORT: 2, _LONG: 4, _DOUBLE: 8, _ASCII: 1}
    fmt = {_SHORT: "H", _LONG: "I", _DOUBLE: "d"}
    entries = sorted(entries)
    ifd_len = 2 + 12 * len(entries) + 4
    extra = b""
    out = struct.pack("<H", len(entries))
    for tag, typ, values in entries:
        if typ == _ASCII:
            raw = values.encode("ascii") + b"\0"
            count = len(raw)
        else:
            raw = struct.pack("<" + fmt[typ] * len(values), *values)
            count = len(values)
        if count * sizes[typ] <= 4:
            out += struct.pack("<HHI", tag, typ, count) + raw.ljust(4, b"\0")
        else:
            off = data_start + ifd_len + len(extra)
            out += struct.pack("<HHII", tag, typ, count, off)
            extra += raw + (b"\0" if len(raw) % 2 else b"")
    out += struct.pack("<I", 0)
    return out, extra


class _SceneWriter:
    def __init__(self, path, meta):
        self.path = path = mounted_path(path)
        self.tmp = f"{path}.part-{uuid.uuid4().hex[:8]}"
        os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
        self.fh = open(self.tmp, "wb")
        self.fh.write(b"II" + struct.pack("<HI", 42, 0))
        self.meta = meta
        self.w, self.h = int(meta["width"]), int(meta["height"])
        self.nx, self.ny = -(-self.w // TILE), -(-self.h // TILE)
        self.offsets = [0] * (self.nx * self.ny)
        self.counts = [0] * (self.nx * self.ny)
        self.written = set()

    def tile(self, bx, by, bw, bh, cells):
        arr = np.full((TILE, TILE), NODATA, dtype="<f4")
        vals = np.array([NODATA if v is None or (isinstance(v, float) and np.isnan(v)) else v for v in cells],
                        dtype="<f4").reshape(bh, bw)
        arr[:bh, :bw] = vals
        self._put(bx, by, arr)

    def _put(self, bx, by, arr):
        k = by * self.nx + bx
        payload = zlib.compress(arr.tobytes(), 6)
        self.offsets[k] = self.fh.tell()
        self.counts[k] = len(payload)
        self.fh.write(payload)
        if self.fh.tell() % 2:
            self.fh.write(b"\0")
        self.written.add(k)

    def close(self):
        empty = np.full((TILE, TILE), NODATA, dtype="<f4")
        for k in range(self.nx * self.ny):
            if k not in self.written:
                self._put(k % self.nx, k // self.nx, empty)
        m = self.meta
        # Model type and code key: 2 and 2048 for longitude/latitude, 1 and 3072 for projected coordinates.
        model, code = (2, 2048) if m["epsg"] == GEOGRAPHIC else (1, 3072)
        geokeys = [1, 1, 0, 3, 1024, 0, 1, model, 1025, 0, 1, 1, code, 0, 1, int(m["epsg"])]
        entries = [
            (256, _LONG, [self.w]), (257, _LONG, [self.h]), (258, _SHORT, [32]), (259, _SHORT, [8]),
            (262, _SHORT, [1]), (277, _SHORT, [1]), (284, _SHORT, [1]), (317, _SHORT, [1]),
            (322, _LONG, [TILE]), (323, _LONG, [TILE]), (324, _LONG, self.offsets), (325, _LONG, self.counts),
            (339, _SHORT, [3]), (33550, _DOUBLE, [float(m["dx"]), abs(float(m["dy"])), 0.0]),
            (33922, _DOUBLE, [0.0, 0.0, 0.0, float(m["x0"]), float(m["y0"]), 0.0]),
            (34735, _SHORT, geokeys), (42113, _ASCII, "%g" % NODATA)]
        start = self.fh.tell()
        ifd, extra = _ifd(entries, start)
        self.fh.write(ifd + extra)
        self.fh.seek(4)
        self.fh.write(struct.pack("<I", start))
        size = os.path.getsize(self.tmp)
        self.fh.close()
        os.replace(self.tmp, self.path)
        return len(self.offsets), size


META_COLS = ("width", "height", "epsg", "x0", "dx", "y0", "dy")


def _write_partition(batches):
    current, writer = None, None
    rows = []
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            if rec.scene_id != current:
                if writer is not None:
                    rows.append((current, writer.path, *writer.close()))
                current = rec.scene_id
                writer = _SceneWriter(rec.path, {c: getattr(rec, c) for c in META_COLS})
            writer.tile(rec.bx, rec.by, rec.block_width, rec.block_height, list(rec.cells))
    if writer is not None:
        rows.append((current, writer.path, *writer.close()))
    if rows:
        yield pd.DataFrame(rows, columns=[f.name for f in WRITE_STATUS.fields])


def write_geotiffs(blocks: DataFrame, meta: DataFrame, paths: DataFrame) -> DataFrame:
    """Write one GeoTIFF per scene from ``tile_blocks`` output; returns a status row per file.

    ``paths`` maps scene_id to its destination ``path`` on a file system the
    executors share.  The per-scene metadata rides along each block row
    (a size-checked broadcast join), so nothing passes through the driver.
    """
    ship_package(blocks.sparkSession)
    m = meta.select("scene_id", *META_COLS).join(paths.select("scene_id", "path"), "scene_id")
    ordered = (blocks.join(broadcast_if_small(m), "scene_id")
               .repartition("scene_id").sortWithinPartitions("scene_id", "by", "bx"))
    cols = ["scene_id", "path", *META_COLS, "bx", "by", "block_width", "block_height", "cells"]
    return ordered.select(*cols).mapInPandas(_write_partition, WRITE_STATUS)


# ------------------------------------------------------------------- reading

BLOCK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("bx", T.IntegerType()), T.StructField("by", T.IntegerType()),
    T.StructField("block_width", T.IntegerType()), T.StructField("block_height", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.DoubleType()))])
GEO_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("epsg", T.IntegerType()), T.StructField("x0", T.DoubleType()), T.StructField("dx", T.DoubleType()),
    T.StructField("y0", T.DoubleType()), T.StructField("dy", T.DoubleType())])

_NP = {(1, 8): "u1", (1, 16): "<u2", (1, 32): "<u4", (2, 8): "i1", (2, 16): "<i2", (2, 32): "<i4",
       (3, 32): "<f4", (3, 64): "<f8"}


def _tags(buf):
    if buf[:2] != b"II":
        raise ValueError("only little-endian TIFF is supported")
    (off,) = struct.unpack_from("<I", buf, 4)
    (n,) = struct.unpack_from("<H", buf, off)
    sizes = {1: 1, 2: 1, 3: 2, 4: 4, 12: 8, 16: 8}
    fmt = {1: "B", 3: "H", 4: "I", 12: "d", 16: "Q"}
    tags = {}
    for i in range(n):
        tag, typ, count = struct.unpack_from("<HHI", buf, off + 2 + 12 * i)
        size = sizes.get(typ, 1) * count
        pos = off + 2 + 12 * i + 8
        if size > 4:
            (pos,) = struct.unpack_from("<I", buf, pos)
        if typ == 2:
            tags[tag] = bytes(buf[pos:pos + count]).rstrip(b"\0").decode("ascii", "replace")
        else:
            tags[tag] = list(struct.unpack_from("<" + fmt[typ] * count, buf, pos))
    return tags


def _georeferencing(t: dict) -> tuple:
    """(width, height, epsg, x0, dx, y0, dy) of the tags of one GeoTIFF."""
    scale = t.get(33550, [1.0, 1.0, 0.0])
    tie = t.get(33922, [0, 0, 0, 0.0, 0.0, 0])
    geo = t.get(34735, [])
    epsg = None
    for k in range(4, len(geo), 4):
        if geo[k] in (2048, 3072):
            epsg = geo[k + 3]
    return t[256][0], t[257][0], epsg, float(tie[3]), float(scale[0]), float(tie[4]), -float(scale[1])


def decode_geotiff(path: str, buf: bytes, block: int = TILE):
    """Yield (bx, by, cells) of each block of one GeoTIFF, NaN for no data.

    Only one row of blocks is decoded at a time, however large the image is.
    """
    t = _tags(buf)
    w, h = t[256][0], t[257][0]
    bits = t.get(258, [8])[0]
    comp = t.get(259, [1])[0]
    if t.get(317, [1])[0] != 1:
        raise ValueError(f"{path} uses a TIFF predictor, which is not supported")
    dtype = np.dtype(_NP[(t.get(339, [1])[0], bits)])
    nodata = float(t[42113]) if 42113 in t else None
    # A stripped image is one of tiles as wide as the image, the last of which may be cut short.
    tiled = 322 in t
    tw, th = (t[322][0], t[323][0]) if tiled else (w, min(h, t.get(278, [h])[0]))
    offsets, counts = (t[324], t[325]) if tiled else (t[273], t[279])
    nx = -(-w // tw)

    @lru_cache(maxsize=nx)
    def tile(k):
        b = buf[offsets[k]:offsets[k] + counts[k]]
        a = np.frombuffer(zlib.decompress(b) if comp in (8, 32946) else b, dtype=dtype)
        return a.reshape(-1, tw)

    for by in range(-(-h // block)):
        top, bottom = by * block, min(h, (by + 1) * block)
        rows = np.empty((bottom - top, w), dtype=np.float64)
        for ty in range(top // th, -(-bottom // th)):
            y0, y1 = max(top, ty * th), min(bottom, (ty + 1) * th)
            for tx in range(nx):
                x0, x1 = tx * tw, min(w, (tx + 1) * tw)
                rows[y0 - top:y1 - top, x0:x1] = tile(ty * nx + tx)[y0 - ty * th:y1 - ty * th, :x1 - x0]
        if nodata is not None:
            rows[rows == nodata] = np.nan
        for bx in range(-(-w // block)):
            yield bx, by, rows[:, bx * block:(bx + 1) * block]


def _decode_batches(batches):
    """One batch per block, so that a task never holds a whole decoded image."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name, buf = path.as_py(), content.as_buffer()
            for bx, by, part in decode_geotiff(name, memoryview(buf)):
                flat = part.ravel()
                cells = pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), pa.array(flat, mask=np.isnan(flat)))
                numbers = [pa.array([v], pa.int32()) for v in (bx, by, part.shape[1], part.shape[0])]
                yield pa.RecordBatch.from_arrays([pa.array([name]), *numbers, cells], BLOCK_SCHEMA.names)


def _read_georeferencing(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            width, height, epsg, *place = _georeferencing(_tags(memoryview(content.as_buffer())))
            numbers = [pa.array([v], pa.int32()) for v in (width, height, epsg)] + [pa.array([v], pa.float64()) for v in place]
            yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), *numbers], GEO_SCHEMA.names)


def read_rasters(spark: SparkSession, path_glob: str) -> tuple[DataFrame, DataFrame]:
    """(blocks, raster_meta) of every GeoTIFF matching ``path_glob``.

    One file is one row of ``binaryFile`` (up to 2 GB), decoded in executors.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInArrow(_decode_batches, BLOCK_SCHEMA), files.mapInArrow(_read_georeferencing, GEO_SCHEMA).distinct()
