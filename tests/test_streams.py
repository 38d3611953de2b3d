"""Streaming jobs: per-batch emission, restarts from checkpoints, exactly-once output.

Batch 0: (A, 'nice nice'), (B, 'fine'), (C, 'dull'); batch 1: (A, 'fine'),
(D, null body), plus an undecodable message. The stream is stopped and
restarted from its checkpoint between the batches.
"""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import lexicon_df
from lexiscope.operators import locate, scoring
from lexiscope.plans import streams
from lexiscope.plans.collect import collect_job
from lexiscope.plans.locate import parsed_coordinates
from lexiscope.sinks import score_table, topic
from lexiscope.sources import tables
from lexiscope.streaming import jobs
from lexiscope.streaming.sources import read_topic_stream

DRAIN = {"availableNow": True}


def page_value(query, body):
    return json.dumps({"link": "http://x.example/", "query": query, "body": body}).encode()


BATCHES = [
    [("travel in A", "nice nice"), ("travel in B", "fine"), ("travel in C", "dull")],
    [("travel in A", "fine"), ("travel in D", None), "{broken", ""],
]


def land(spark, folder, batch_no):
    rows = []
    for i, item in enumerate(BATCHES[batch_no]):
        value = item.encode() if isinstance(item, str) else page_value(*item)
        rows.append((batch_no * 10 + i, "pages", 0, None, None, value))
    df = spark.createDataFrame(rows, "offset bigint, topic string, partition int, timestamp timestamp, key binary, value binary")
    df.coalesce(1).write.mode("append").parquet(folder)


def run_in_two_restarts(spark, scratch, start, lex=None):
    source = f"{scratch}/topic"
    out = jobs.outputs_under(f"{scratch}/job")
    lex = lex or lexicon_df(spark, ["nice", "fine", "good-looking"])
    for b in range(2):
        land(spark, source, b)
        stream = read_topic_stream(spark, source, max_files_per_trigger=1)
        jobs.run_until_drained(start(stream, lex, out))
    return out


def batch_rows(spark, out, schema):
    rows = topic.read_batches(spark, out.output, schema).collect()
    by_batch = {}
    for r in rows:
        d = r.asDict()
        by_batch.setdefault(d.pop("batch"), set()).add(tuple(d.values()))
    return [by_batch[k] for k in sorted(by_batch)]


def test_all_known_phrases_every_batch(spark, scratch):
    out = run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.running_query_scores(s, l, o, DRAIN))
    got = batch_rows(spark, out, "query STRING, score BIGINT")
    assert got == [
        {("travel in A", 2), ("travel in B", 1), ("travel in C", 0)},
        {("travel in A", 3), ("travel in B", 1), ("travel in C", 0), ("travel in D", 0)},
    ]
    rejects = spark.read.parquet(out.rejects).select("offset", "reason").collect()
    assert sorted((r.offset, r.reason) for r in rejects) == [(12, "undecodable"), (13, "undecodable")]


def test_word_list_too_long_for_an_expression(spark, scratch):
    long_list = spark.range(100_001).select(F.concat(F.lit("w"), "id").alias("word")).union(lexicon_df(spark, ["nice", "fine", "nice"]))
    out = run_in_two_restarts(spark, f"{scratch}/q", lambda s, l, o: jobs.running_query_scores(s, l, o, DRAIN), long_list)
    assert batch_rows(spark, out, "query STRING, score BIGINT")[-1] == {
        ("travel in A", 3), ("travel in B", 1), ("travel in C", 0), ("travel in D", 0)
    }
    out = run_in_two_restarts(spark, f"{scratch}/c", lambda s, l, o: jobs.running_country_scores(s, l, o, DRAIN), long_list)
    assert batch_rows(spark, out, "country STRING, score BIGINT") == [{("A", 2), ("B", 1)}, {("A", 3)}]


def test_changed_countries_only(spark, scratch):
    out = run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.running_country_scores(s, l, o, DRAIN))
    assert batch_rows(spark, out, "country STRING, score BIGINT") == [{("A", 2), ("B", 1)}, {("A", 3)}]
    final = {r.country: r.score for r in jobs.latest_rows(spark, out.output, "country STRING, score BIGINT", "country").collect()}
    assert final == {"A": 3, "B": 1}


def test_touched_phrases_with_zeros_as_int_messages(spark, scratch):
    out = run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.changelog_stream_job(s, l, o, DRAIN))
    got = batch_rows(spark, out, "key BINARY, value BINARY")
    decode = lambda rows: {(bytes(k).decode(), int.from_bytes(bytes(v), "big", signed=True)) for k, v in rows}
    assert decode(got[0]) == {("travel in A", 2), ("travel in B", 1), ("travel in C", 0)}
    assert decode(got[1]) == {("travel in A", 3), ("travel in D", 0)}


def test_country_text_messages(spark, scratch):
    out = run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.country_stream_job(s, l, o, DRAIN))
    final = {bytes(r.key): bytes(r.value) for r in jobs.latest_rows(spark, out.output, "key BINARY, value BINARY", "key").collect()}
    assert final == {b"A": b"3", b"B": b"1"}


def test_snapshot_upserts_every_batch(spark, scratch):
    base = spark.createDataFrame(
        [("travel in A", "A", "score", b"100", None), ("travel in Z", "A", "score", b"5", None), ("travel in A", "B", "note", b"n", None)],
        "row_key string, family string, qualifier string, value binary, version timestamp",
    )
    table = f"{scratch}/table"
    score_table.create(base, table)
    run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.snapshot_stream_job(s, l, table, o, DRAIN))
    got = {(r.row_key, r.qualifier): bytes(r.value) for r in score_table.read_current(spark, table).collect()}
    assert got == {
        ("travel in A", "score"): b"3",
        ("travel in A", "note"): b"n",
        ("travel in B", "score"): b"1",
        ("travel in C", "score"): b"0",
        ("travel in D", "score"): b"0",
        ("travel in Z", "score"): b"5",
    }
    written = score_table.read_versions(spark, table).where("write != 'import'").groupBy("write").count()
    assert sorted(r["count"] for r in written.collect()) == [2, 3]  # the second batch left B and C alone


def test_landing_neither_loses_nor_repeats(spark, scratch):
    out = run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.land_page_stream(s, o, DRAIN))
    # a third run with nothing new must not add rows
    stream = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    jobs.run_until_drained(jobs.land_page_stream(stream, out, DRAIN))
    pages = sorted((r.query, r.body) for r in spark.read.parquet(out.output).collect())
    assert pages == sorted([("travel in A", "nice nice"), ("travel in B", "fine"), ("travel in C", "dull"), ("travel in A", "fine"), ("travel in D", None)])
    assert sorted(r.offset for r in spark.read.parquet(out.rejects).collect()) == [12, 13]


def test_stream_total_equals_batch_total(spark, scratch):
    out = run_in_two_restarts(spark, scratch, lambda s, l, o: jobs.query_score_changelog(s, l, o, DRAIN))
    streamed = {r.query: r.score for r in jobs.latest_rows(spark, out.output, "query STRING, score BIGINT", "query").collect()}
    from lexiscope.operators import messages, scoring

    landed = spark.read.parquet(f"{scratch}/topic")
    pages = messages.decoded_page_messages(landed).where(F.col("query").isNotNull())
    batch = {r.query: r.score for r in scoring.query_scores(pages, lexicon_df(spark, ["nice", "fine"])).collect()}
    assert streamed == batch


def test_located_stream_joins_coordinates(spark, scratch):
    source = f"{scratch}/scores"
    rows = [(0, "scores", 0, None, b"Chad", b"4"), (1, "scores", 0, None, b"Nowhere", b"1"), (2, "scores", 0, None, None, b"2"), (3, "scores", 0, None, b"Chad", b"n/a")]
    spark.createDataFrame(rows, "offset bigint, topic string, partition int, timestamp timestamp, key binary, value binary").write.parquet(source)
    coords = spark.createDataFrame([("Chad", 18.7, 15.4), ("Chad", 18.7, 15.4)], "country string, longitude double, latitude double")
    out = jobs.outputs_under(f"{scratch}/job")
    jobs.run_until_drained(jobs.locate_stream_job(read_topic_stream(spark, source), coords, out, DRAIN))
    got = Counter(tuple(r) for r in spark.read.parquet(out.output).drop("offset").collect())
    assert got == Counter({("Chad", 4, 18.7, 15.4): 2, ("Chad", None, 18.7, 15.4): 2})


def test_processing_time_trigger_resumes_after_stop(spark, scratch):
    source = f"{scratch}/topic"
    out = jobs.outputs_under(f"{scratch}/job")
    lex = lexicon_df(spark, ["nice", "fine"])
    for b in range(2):
        land(spark, source, b)
        queries = jobs.running_query_scores(
            read_topic_stream(spark, source), lex, out, {"processingTime": "1 second"}
        )
        for q in queries:
            q.processAllAvailable()
            q.stop()
    final = {r.query: r.score for r in jobs.latest_rows(spark, out.output, "query STRING, score BIGINT", "query").collect()}
    assert final == {"travel in A": 3, "travel in B": 1, "travel in C": 0, "travel in D": 0}


def test_state_partitions_apply_to_the_job_only(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    source = f"{scratch}/topic"
    land(spark, source, 0)
    out = jobs.outputs_under(f"{scratch}/job", state_partitions=2)
    lex = lexicon_df(spark, ["nice", "fine"])
    jobs.run_until_drained(jobs.running_country_scores(read_topic_stream(spark, source), lex, out, DRAIN))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    final = {r.country: r.score for r in jobs.latest_rows(spark, out.output, "country STRING, score BIGINT", "country").collect()}
    assert final == {"A": 2, "B": 1}


def test_any_batching_with_restarts_equals_the_batch_totals(spark, scratch, data_dir):
    import os
    import random

    from lexiscope.operators import messages, scoring
    from lexiscope.sources import tables

    root = os.path.join(data_dir, "sf0.001")
    topic_rows = tables.page_messages(spark, root)
    lex = tables.lexicon(spark, root)
    pages = messages.decoded_page_messages(topic_rows).where(F.col("query").isNotNull())
    batch = {r.query: r.score for r in scoring.query_scores(pages, lex).collect()}
    offsets = [r.offset for r in topic_rows.select("offset").collect()]
    for seed in (1, 2):
        rng = random.Random(seed)
        parts = rng.randint(2, 4)
        assignment = {o: rng.randrange(parts) for o in offsets}
        source, out = f"{scratch}/topic-{seed}", jobs.outputs_under(f"{scratch}/job-{seed}", state_partitions=3)
        for p in range(parts):
            chosen = [o for o, a in assignment.items() if a == p]
            topic_rows.where(F.col("offset").isin(chosen)).coalesce(1).write.mode("append").parquet(source)
            stream = read_topic_stream(spark, source, max_files_per_trigger=1)
            jobs.run_until_drained(jobs.running_query_scores(stream, lex, out, DRAIN))
        streamed = {r.query: r.score for r in jobs.latest_rows(spark, out.output, "query STRING, score BIGINT", "query").collect()}
        assert streamed == batch


def test_stream_plan_combines_map_side_without_python(spark, scratch, capsys):
    source = f"{scratch}/topic"
    land(spark, source, 0)
    out = jobs.outputs_under(f"{scratch}/job", state_partitions=2)
    queries = jobs.running_country_scores(read_topic_stream(spark, source), lexicon_df(spark, ["nice"]), out, DRAIN)
    jobs.run_until_drained(queries)
    capsys.readouterr()
    queries[0].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan
    # partial counts per country are folded in each task before the state store
    assert plan.index("partial_count") > plan.index("StateStoreSave")
    assert "Python" not in plan and "ArrowEval" not in plan


def test_a_table_stored_as_a_folder_streams_like_one_file(spark, data_dir, scratch):
    from lexiscope.plans import streams

    for table in ("page_messages", "lexicon"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one, many = (sorted(map(str, streams.running_query_scores(spark, root).collect())) for root in (f"{data_dir}/sf0.001", scratch))
    assert one == many and one


def test_days_stay_open_for_late_messages(spark, scratch):
    """Made-up messages around midnight UTC, some a day late, with a restart between two batches."""
    schema = "offset bigint, topic string, partition int, timestamp timestamp, key binary, value binary"
    lex, out = lexicon_df(spark, ["nice"]), jobs.outputs_under(f"{scratch}/job")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        for batch in ([("2026-03-01 23:59:59", 1), ("2026-03-02 00:00:00", 2)], [("2026-03-02 23:00:00", 1), ("2026-03-01 00:00:00", 4)]):
            rows = [(i, "pages", 0, dt.datetime.fromisoformat(f"{t}+00:00"), None, page_value("travel in A", "nice " * n)) for i, (t, n) in enumerate(batch)]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
            jobs.run_until_drained(jobs.country_trend_job(read_topic_stream(spark, f"{scratch}/topic"), lex, out, DRAIN))
        found = jobs.latest_rows(spark, out.output, "day DATE, country STRING, score BIGINT", ["day", "country"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(str(r.day), r.country, r.score) for r in found} == {("2026-03-01", "A", 5), ("2026-03-02", "A", 3)}


def test_the_chain_from_phrases_to_the_map_resumes_anywhere(spark, scratch, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.01")
    pages = collect_job(spark, root, out=f"{scratch}/pages")
    totals = scoring.country_scores(pages, tables.lexicon(spark, root))
    expected = Counter(map(tuple, locate.locate(totals, parsed_coordinates(spark, root)).collect()))
    assert expected

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for stage in ("country_stream_job", "locate_stream_job"):
        with monkeypatch.context() as patch:
            patch.setattr(jobs, stage, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                streams.phrase_to_map_job(spark, root, f"{scratch}/work")
    for _ in range(2):
        assert Counter(map(tuple, streams.phrase_to_map_job(spark, root, f"{scratch}/work").collect())) == expected


def test_located_scores_print_to_the_console(spark, scratch):
    rows = [(1, "A", b"5"), (2, "nowhere", b"7"), (3, "A", b"6")]
    messages = spark.createDataFrame(rows, "offset bigint, key string, value binary")
    messages.withColumn("key", F.col("key").cast("binary")).write.parquet(f"{scratch}/scores")
    coords = spark.createDataFrame([("A", 1.0, 2.0)], "country string, longitude double, latitude double")
    queries = jobs.locate_stream_job(read_topic_stream(spark, f"{scratch}/scores"), coords, jobs.outputs_under(scratch), DRAIN, sink="console")
    jobs.run_until_drained(queries)
    progress = queries[0].lastProgress
    assert "Console" in progress["sink"]["description"] and progress["sink"]["numOutputRows"] == 2


def test_stream_of_countries_on_the_map_equals_the_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scores = {r.key.decode(): int(r.value) for r in streams.country_stream_job(spark, root).collect()}
    coords = parsed_coordinates(spark, root).collect()
    expected = Counter((r.country, scores[r.country], r.longitude, r.latitude) for r in coords if r.country in scores)
    assert Counter(map(tuple, streams.country_map_stream(spark, root).collect())) == expected != Counter()


def send_pages(spark, folder, rows):
    """``rows`` lists (offset, seconds, link, query, body)."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    sent = [
        (offset, "pages", 0, start + dt.timedelta(seconds=at), None, json.dumps({"link": link, "query": query, "body": body}).encode())
        for offset, at, link, query, body in rows
    ]
    schema = "offset bigint, topic string, partition int, timestamp timestamp, key binary, value binary"
    spark.createDataFrame(sent, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("extra_words", [0, 100_001])
def test_newer_copy_of_a_page_replaces_its_score(spark, scratch, extra_words):
    lexicon = spark.range(extra_words).select(F.concat(F.lit("w"), "id").alias("word")).union(lexicon_df(spark, ["nice"]))
    a, b, c = "travel in A", "travel in B", "travel in C"
    batches = [
        [(0, 5, "x", a, "nice nice"), (1, 5, "x", a, "nice nice nice"), (2, 5, "x", b, "nice"), (3, 1, "y", c, "nice"), (4, 1, None, a, "nice")],
        [(5, 4, "x", a, "nice"), (6, 9, "x", b, None), (7, 1, "y", c, "nice"), (8, 1, "z", None, "nice")],
        [(9, 10, "x", a, "nice dull"), (10, 10, "z", a, "nice")],
    ]
    out = jobs.outputs_under(f"{scratch}/job")
    for rows in batches:
        send_pages(spark, f"{scratch}/topic", rows)
        stream = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        jobs.run_until_drained(jobs.recrawl_stream_job(stream, lexicon, out, DRAIN))
    sent = [{(bytes(k), v and bytes(v)) for k, v in batch} for batch in batch_rows(spark, out, "key BINARY, value BINARY")]
    assert sent == [{(b"A", b"3"), (b"B", b"1"), (b"C", b"1")}, {(b"B", None)}, {(b"A", b"2")}]
    rejects = spark.read.parquet(out.rejects).collect()
    assert {(r.offset, r.reason) for r in rejects} == {(4, "no link"), (8, "no query")}


def test_stored_pages_count_once_before_the_topic(spark, scratch):
    pages = spark.createDataFrame([("x", "travel in A", "nice nice"), ("y", "travel in S", "nice"), ("z", None, "nice")], "link string, query string, body string")
    out = jobs.outputs_under(f"{scratch}/job")

    def run(publish=None):
        stream = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        jobs.run_until_drained(jobs.backfill_stream_job(stream, pages, lexicon_df(spark, ["nice", "fine"]), out, DRAIN, publish))

    def fail_in_first_batch(messages, batch_id):
        if batch_id == 0:
            raise RuntimeError("stopped on purpose")
        topic.write_batch(messages, out.output, batch_id)

    land(spark, f"{scratch}/topic", 0)
    with pytest.raises(Exception, match="stopped on purpose"):
        run(fail_in_first_batch)
    run()
    land(spark, f"{scratch}/topic", 1)
    run()
    latest = jobs.latest_rows(spark, out.output, "key BINARY, value BINARY", "key").collect()
    assert {bytes(r.key): bytes(r.value) for r in latest} == {b"A": b"5", b"B": b"1", b"S": b"1"}
