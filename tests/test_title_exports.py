"""Title exports at a lasting place: only batches with new documents are written again."""

import datetime as dt
import os

import pytest

from compare import data_dir
from inkline.functions.time import BUCKET_ORIGIN
from inkline.plans.doc_jobs import REFRESH_CUTOFF, export_titles, title_export_refresh
from inkline.sources.tables import read_table


def batch_of(created_at):
    return (created_at.replace(tzinfo=dt.timezone.utc) - BUCKET_ORIGIN) // dt.timedelta(minutes=20) + 1


def exported(path):
    """Each batch's file as (text, time of writing)."""
    out = {}
    for folder in os.scandir(path):
        if folder.is_dir():
            (file,) = [f for f in os.scandir(folder) if f.name.startswith("part-")]
            out[int(folder.name.removeprefix("batch_no="))] = (open(file.path, "rb").read(), file.stat().st_mtime_ns)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh(spark, scale, tmp_dir):
    docs = read_table(spark, data_dir(scale), "store_docs").toPandas()
    batches = [batch_of(t.to_pydatetime()) for t in docs.created_at]
    late = [t.to_pydatetime().replace(tzinfo=dt.timezone.utc) >= REFRESH_CUTOFF for t in docs.inserted_at]
    changed = {b for b, new in zip(batches, late) if new}
    rows = title_export_refresh(spark, data_dir(scale), out=f"{tmp_dir}/titles").collect()
    assert sorted(map(tuple, rows)) == sorted((o, b, "null" if t is None else t, 2 if b in changed else 1) for o, b, t in zip(docs.oid, batches, docs.title))
    lines = {}
    for r in rows:
        lines.setdefault(r.batch_no, []).append(r.line)
    files = exported(f"{tmp_dir}/titles")
    assert {b: sorted(text.decode().split("\r\n")) for b, (text, _) in files.items()} == {b: sorted([*ls, ""]) for b, ls in lines.items()}
    first, second = ([t for b, (_, t) in files.items() if (b in changed) == again] for again in (False, True))
    assert first and second and max(first) < min(second)


def test_export_replaces_only_its_own_batch(spark, tmp_dir):
    docs = read_table(spark, data_dir("sf0.001"), "store_docs").limit(2000).collect()
    one, two = sorted({batch_of(r.created_at) for r in docs})[:2]
    for n in (one, two, one):
        export_titles(spark, data_dir("sf0.001"), n, tmp_dir)
    assert set(exported(tmp_dir)) == {one, two}
