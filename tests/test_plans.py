"""Physical plans: JVM-only scoring, one regex chain, pruned scans, bounded broadcasts."""

from conftest import lexicon_df
from pyspark.sql import functions as F

from lexiscope.operators import collect, locate, messages, scoring
from lexiscope.sources import tables


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_stage_and_one_regex_chain(spark, scratch):
    pages = spark.createDataFrame([("l", "q", "<p>nice</p>")] * 3, "link string, query string, body string")
    pages.write.parquet(f"{scratch}/pages")
    df = scoring.query_scores(tables.read_pages_parquet(spark, f"{scratch}/pages"), lexicon_df(spark, ["nice"] + [f"w{i}" for i in range(12)]))
    plan = executed(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    # one regex pass for hidden content and three per page part (body and head), not repeated per use
    assert plan.count("regexp_replace(") == 7
    # the word list is a hash set inside the expression, not a join
    assert "INSET" in plan and "Join" not in plan
    assert "ReadSchema: struct<query:string,body:string>" in plan


def test_coordinates_broadcast_only_when_small(spark):
    scores = spark.createDataFrame([("Chad", 1)], "country string, score bigint")
    coords = spark.createDataFrame([("Chad", 1.0, 2.0), ("Peru", 3.0, 4.0)], "country string, longitude double, latitude double")
    assert "BroadcastHashJoin" in executed(locate.locate(scores, coords))
    hinted = locate.bounded_broadcast(coords, 1)
    assert hinted is coords


def test_explodes_and_country_filters_keep_one_regex_chain(spark, scratch):
    pages = spark.createDataFrame([("l", "travel in X", "<p>nice</p>")] * 3, "link string, query string, body string")
    pages.write.parquet(f"{scratch}/pages")
    stored = tables.read_pages_parquet(spark, f"{scratch}/pages")
    lex = lexicon_df(spark, ["nice", "fine"])
    # 7 = one pass for the page, three for its body and three for its head; the
    # country expression adds one more
    for df, passes in [
        (scoring.country_scores(stored, lex), 8),
        (scoring.country_words(stored), 8),
        (scoring.lexicon_hits(stored, lex), 8),
        (scoring.query_word_frequencies(stored), 7),
        (scoring.word_frequencies(stored), 7),
    ]:
        assert executed(df).count("regexp_replace(") == passes


def test_word_frequencies_do_not_shuffle_an_input_with_enough_splits(spark):
    pages = spark.createDataFrame([("l", "q", "a b a")] * 8, "link string, query string, body string").repartition(8).cache()
    pages.count()
    assert "Exchange" not in executed(scoring.word_frequencies(pages)).split("InMemoryRelation")[0]


def test_page_messages_are_parsed_once(spark):
    values = spark.createDataFrame([(1, b'{"link":"a"}')], "offset bigint, value binary")
    assert executed(messages.decoded_page_messages(values)).count("from_json(") == 1


def test_joins_split_a_frequent_request_url_and_link(spark, scratch):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        n = F.col("id")
        often = F.when(n % 10 < 7, F.lit(0)).otherwise(n % 500)
        lines = spark.range(0, 40000, 1, 8).select(n.alias("line_no"), F.concat(F.lit("phrase "), often).alias("line"))
        results = spark.range(500).select(
            n.alias("request_id"),
            F.lit("q").alias("query"),
            F.concat(F.lit(collect.SEARCH_BASE + "phrase+"), n).alias("request_url"),
            F.lit(200).alias("status"),
            F.lit("2026-03-01").cast("timestamp").alias("fetched_at"),
            F.concat(F.lit("<body><a href='/url?q=http://x.example/"), n, F.lit("&sa=U'>")).alias("html"),
        )
        fetches = results.select(
            F.col("request_id").alias("fetch_id"),
            F.concat(F.lit("http://x.example/"), "request_id").alias("link"),
            "fetched_at",
            "status",
            F.lit(None).cast("string").alias("error"),
            F.array(F.lit("x")).alias("body_lines"),
        )
        links = collect.query_links(lines, results)
        links.write.parquet(f"{scratch}/links")
        stored = spark.read.parquet(f"{scratch}/links").repartition(8)
        for df in (links, collect.collected_pages(lines, results, fetches, links=stored)):
            assert len(df.collect()) == 40000
            assert "skew=true" in executed(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
