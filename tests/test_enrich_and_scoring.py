from collections import Counter

from pyspark.sql import functions as F

from forumtone.operators.enrich import enrich_with_users
from forumtone.operators.scoring import lexicon_match, polarity_counts, score_text
from forumtone.sources.lexicon import lexicon_table, load_lexicon, read_word_list_files, swap_lists

# Made-up user records: a NULL name, an empty location, a shared id, user -1 and a missing id.
USERS = [
    (7, "ann", "Lisbon"),
    (8, "bob", None),
    (9, None, ""),
    (10, "dup-a", "x"),
    (10, "dup-b", "y"),
    (-1, "system", ""),
    (None, "no id", "z"),
]


def _facts(spark, n_hot=40):
    rows = [(f"o{i}", a) for i, a in enumerate([7, 8, 9, 10, 11, -1, 12])]
    rows += [(f"h{i}", 7) for i in range(n_hot)]
    return spark.createDataFrame(rows, "origin STRING, userId BIGINT")


def _users(spark):
    return spark.createDataFrame(USERS, "id BIGINT, name STRING, location STRING")


def _brute_force(facts, users):
    out = []
    for origin, uid in facts:
        matches = [(n, loc) for i, n, loc in users if i is not None and i == uid]
        if not matches:
            out.append((origin, uid, "Missing user name", "Missing location"))
        for n, loc in matches:
            out.append((origin, uid, n if n is not None else "Missing user name",
                        loc if loc is not None else "Missing location"))
    return Counter(out)


def test_enrichment_fallbacks_duplicates_and_strategies(spark):
    facts, users = _facts(spark), _users(spark)
    expected = _brute_force([tuple(r) for r in facts.collect()], USERS)
    broadcast = enrich_with_users(facts, users, "userId")
    salted = enrich_with_users(facts, users, "userId", broadcast_rows=0, salt_by="origin", hot_rows=5)
    plain = enrich_with_users(facts, users, "userId", broadcast_rows=0)
    for df in (broadcast, salted, plain):
        assert df.columns == ["origin", "userId", "userName", "location"]
        assert Counter(tuple(r) for r in df.collect()) == expected


def test_salted_join_spreads_hot_author(spark):
    facts, users = _facts(spark, n_hot=200), _users(spark)
    salted = enrich_with_users(facts, users, "userId", broadcast_rows=0, salt_by="origin", hot_rows=20)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert salted.where("userId = 7").count() == 201


def test_lexicon_load_keeps_entries_verbatim(spark, scratch_dir):
    pos = f"{scratch_dir}/pos.txt"
    neg = f"{scratch_dir}/neg.txt"
    # Made-up word lists with CRLF ends, a duplicate, a hyphen and an empty line.
    with open(pos, "wb") as fh:
        fh.write(b"good\r\ngreat\r\ngood\r\ntop-notch\r\n\r\nboth\r\n")
    with open(neg, "wb") as fh:
        fh.write(b"bad\nboth\nBad\nworse \n")
    lists = read_word_list_files(spark, pos, neg)
    got = {(r.list_name, r.line_no): r.entry for r in lists.collect()}
    assert got[("positive", 1)] == "good" and got[("positive", 5)] == "" and len(got) == 10
    table = {r.word: (r.pos, r.neg) for r in lexicon_table(lists).collect()}
    assert table["good"] == (True, False)
    assert table["both"] == (True, True)
    assert table["Bad"] == (False, True) and table["worse "] == (False, True)
    assert table[""] == (True, False)
    assert len(table) == 8
    swapped = {r.word: (r.pos, r.neg) for r in lexicon_table(swap_lists(lists)).collect()}
    assert swapped["good"] == (False, True)


def _texts(spark):
    rows = [
        ("a", "good good bad both"),
        ("b", "nothing here"),
        ("c", ""),
        ("d", "Good top-notch worse both"),
    ]
    return spark.createDataFrame(rows, "origin STRING, text STRING")


def _lists(spark):
    rows = [("positive", 1, "good"), ("positive", 2, "both"), ("positive", 3, "topnotch"),
            ("negative", 1, "bad"), ("negative", 2, "both"), ("negative", 3, "worse "), ("positive", 4, "good")]
    return spark.createDataFrame(rows, "list_name STRING, line_no INT, entry STRING")


def test_inline_and_join_scoring_agree(spark):
    inline = load_lexicon(_lists(spark))
    joined = load_lexicon(_lists(spark), max_inline_words=0)
    assert inline.inline and not joined.inline
    a = {r.origin: tuple(r)[1:] for r in score_text(_texts(spark), "text", inline).drop("text").collect()}
    b = {r.origin: tuple(r)[1:] for r in score_text(_texts(spark), "text", joined)
         .drop("text").collect()}
    assert a == b
    got = {k: (v[0], v[1], v[2], v[3], v[5]) for k, v in a.items()}
    assert got["a"] == (3, 2, 4, 1, "POSITIVE")
    assert got["b"] == (0, 0, 2, 0, "NEUTRAL")
    assert got["c"] == (0, 0, 0, 0, "NOT_UNDERSTOOD")
    assert got["d"] == (3, 1, 4, 2, "VERY_POSITIVE")
    assert a["c"][4] is None


def test_lexicon_match_rows_per_token(spark):
    lex = load_lexicon(_lists(spark))
    tokens = _texts(spark).select("origin", F.split(F.lower("text"), " ").alias("tokens")).where("origin = 'a'")
    got = [(r.position, r.token, r.pos, r.neg) for r in lexicon_match(tokens, lex, carry=["origin"]).collect()]
    assert sorted(got) == [(0, "good", 1, 0), (1, "good", 1, 0), (2, "bad", 0, 1), (3, "both", 1, 1)]
    joined = load_lexicon(_lists(spark), max_inline_words=0)
    got2 = [(r.position, r.token, r.pos, r.neg) for r in lexicon_match(tokens, joined, carry=["origin"]).collect()]
    assert sorted(got2) == sorted(got)


def test_polarity_counts_never_exceed_tokens(spark):
    lex = load_lexicon(_lists(spark))
    df = polarity_counts(_texts(spark).select("origin", F.split("text", " ").alias("tokens")), lex)
    for r in df.collect():
        assert 0 <= r.pos_score <= len(r.tokens) and 0 <= r.neg_score <= len(r.tokens)


def test_salting_splits_an_author_holding_a_third_of_the_rows(spark):
    # Made-up facts: author 7 writes a third of 30,000 rows.
    facts = spark.range(30000).selectExpr(
        "concat('o', id) AS origin", "CASE WHEN id % 3 = 0 THEN 7 ELSE id % 997 + 100 END AS userId")
    users = spark.range(2000).selectExpr("id", "concat('u', id) AS name", "CAST(NULL AS STRING) AS location")
    # Keep Spark from broadcasting the dimension by itself, as it could not at scale.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = enrich_with_users(facts, users, "userId", broadcast_rows=0)
        salted = enrich_with_users(facts, users, "userId", broadcast_rows=0, salt_by="origin", hot_rows=1000)

        def largest_task(df):
            return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())

        assert largest_task(plain) >= 10000
        assert largest_task(salted) < 6000
        assert salted.count() == plain.count() == 30000
        assert salted.where("userId = 7 AND userName = 'u7'").count() == 10000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
