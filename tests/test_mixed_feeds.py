"""Feed documents in which title objects lie beside other JSON values."""

from __future__ import annotations

import datetime as dt
import json
import random

from reelscope.plans import loading, streams
from reelscope.sources import json_feed
from tests.helpers import write_table

# Made-up bodies: objects beside numbers, texts, nulls and nested arrays, and a text that looks like an object.
BODIES = [
    '[1, {"show_id": "a", "release_year": 2019.0}]', '[null, {"show_id": "b", "release_year": 2019}, "x", true]',
    '["{\\"show_id\\": \\"quoted\\"}", [{"show_id": "nested"}], {"show_id": "c", "cast": "D, E"}]',
    '[3, {"show_id": "d", "show_id": "e"}]', '[1, 2]', '{"show_id": "f"}', '[{"show_id": "g"}', '[]', '7',
]
EXPECTED = {(0, 1, "a", None), (1, 1, "b", 2019), (2, 2, "c", None), (3, 1, "e", None), (5, 0, "f", None)}


def _write(spark, folder, bodies):
    rows = [(i, "aurora", "f.json", dt.datetime(2026, 1, 1 + i % 28), body) for i, body in enumerate(bodies)]
    return write_table(spark, folder, "catalog_json_docs", rows,
                       "doc_id long, platform string, file_name string, received_at timestamp, body string")


def test_every_title_object_is_loaded_with_its_place(spark, tmp_dir):
    folder = _write(spark, tmp_dir, BODIES)
    for job in (loading.import_json_catalogue, loading.resume_json_import, streams.streaming_json_ingest):
        found = {(r.doc_id, r.item_no, r.show_id, r.release_year) for r in job(spark, folder).collect()}
        assert found == EXPECTED, job.__name__
    docs = spark.read.parquet(f"{folder}/catalog_json_docs.parquet")
    assert [r.doc_id for r in json_feed.bad_documents(json_feed.with_items(docs)).collect()] == [6]
    arrivals = streams.streaming_daily_arrivals(spark, folder).collect()
    assert sum(r.titles for r in arrivals) == len(EXPECTED) and sum(r.bad_docs for r in arrivals) == 1


def test_random_arrays_match_a_plain_reader(spark, tmp_dir):
    rng = random.Random(2)
    values = [None, 5, "x", True, 1.5, [], [{"show_id": "n"}], {"notes": 1}, {"show_id": "s", "title": "[{\"'é"}]
    bodies = [[rng.choice(values) for _ in range(rng.randrange(5))] for _ in range(200)]
    folder = _write(spark, tmp_dir, [json.dumps(b, indent=rng.choice((None, 1))) for b in bodies])
    want = {(i, j, v.get("show_id"), v.get("title")) for i, b in enumerate(bodies) for j, v in enumerate(b) if isinstance(v, dict)}
    assert {(r.doc_id, r.item_no, r.show_id, r.title) for r in loading.import_json_catalogue(spark, folder).collect()} == want
