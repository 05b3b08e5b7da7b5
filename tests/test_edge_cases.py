"""Caps, ties, skipped and malformed messages."""

from __future__ import annotations

import json

from fixtures import messages, post

from trendwell.plans import backfill, history, landing


def test_fifty_keys_per_batch_cut_by_key_order(spark):
    rows = [(i, "10:00:01", post("x", "a", [f"tag{i:02d}"])) for i in range(51)]
    summary = backfill.hashtag_summary(messages(spark, rows))
    tags = sorted(r["hashtag"] for r in summary.collect())
    assert len(tags) == 50 and "tag50" not in tags


def test_cap_hides_a_steady_hashtag(spark):
    rows, seq = [], 0
    for batch, clock in enumerate(["10:00:01", "10:00:31", "10:01:01"]):
        for t in range(50):
            for _ in range(2):
                rows.append((seq, clock, post("x", "a", [f"b{batch}t{t:02d}"])))
                seq += 1
        rows.append((seq, clock, post("x", "a", ["steady"])))
        seq += 1
    msgs = messages(spark, rows)
    capped = history.trending_report(backfill.hashtag_summary(msgs), "hashtag", "2017-05-12 10:01:30")
    assert "steady" not in [r["hashtag"] for r in capped.collect()]
    uncapped = history.trending_report(backfill.hashtag_summary(msgs, k=None), "hashtag", "2017-05-12 10:01:30")
    first = uncapped.first()
    assert (first["hashtag"], first["total"]) == ("steady", 3)


def test_author_sample_keeps_first_posts(spark):
    rows = [(i, "10:00:01", post("x", "a")) for i in range(50)]
    rows += [(50 + i, "10:00:02", post("x", "b")) for i in range(60)]
    msgs = messages(spark, rows)
    capped = history.author_report(backfill.author_sample(msgs), "2017-05-12 10:01:00")
    assert [(r["screen_name"], r["total"]) for r in capped.collect()] == [("a", 50)]
    uncapped = history.author_report(backfill.author_sample(msgs, n=None), "2017-05-12 10:01:00")
    assert [(r["screen_name"], r["total"]) for r in uncapped.collect()] == [("b", 60), ("a", 50)]


def test_messages_without_user_do_not_use_the_sample(spark):
    rows = [(i, "10:00:01", post("x")) for i in range(10)]
    rows += [(10 + i, "10:00:02", post("x", f"u{i}")) for i in range(50)]
    assert backfill.author_sample(messages(spark, rows)).count() == 50


def test_length_rule_counts_code_points(spark):
    tags = ["abc", "año", "😀😀😀", "abcd"]
    rows = [(i, "10:00:01", post("x", "a", [t])) for i, t in enumerate(tags)]
    assert [r["hashtag"] for r in backfill.hashtag_summary(messages(spark, rows)).collect()] == ["abcd"]


def test_short_tags_and_stop_words_give_no_rows(spark):
    rows = [(1, "10:00:01", post("the of de", "a", ["AI"]))]
    msgs = messages(spark, rows)
    assert backfill.hashtag_summary(msgs).count() == 0
    assert backfill.keyword_summary(msgs).count() == 0


def test_malformed_and_partial_values(spark):
    # made-up dirty values: cut-off JSON, nulls, empty objects, a non-object, an empty value
    values = ['{"text":', json.dumps({"text": None}), json.dumps({"user": {}}), json.dumps({"entities": {}}),
              "[]", "", None, json.dumps({"text": 5, "user": "bob", "entities": {"hashtags": {"text": "obj"}}})]
    rows = [(i, "10:00:01", v) for i, v in enumerate(values)]
    msgs = messages(spark, rows)
    for summary in (backfill.hashtag_summary(msgs), backfill.keyword_summary(msgs), backfill.author_sample(msgs),
                    backfill.watch_summary(msgs)):
        assert summary.count() == 0
    bad = {r["seq"]: r["reason"] for r in landing.bad_messages(msgs).collect()}
    assert bad == {0: "unparsable", 4: "not_object", 5: "unparsable", 6: "null"}


def test_json_values_that_are_not_objects(spark):
    # made-up values: JSON scalars and arrays, an object with text after it, a byte-order mark
    values = ["null", "true", '"x"', "5", " [1] ", '{"text": "swamp"} x', "\ufeff{}", "{'text': 'swamp'}"]
    rows = [(i, "10:00:01", v) for i, v in enumerate(values)]
    msgs = messages(spark, rows)
    bad = {r["seq"]: r["reason"] for r in landing.bad_messages(msgs).collect()}
    assert bad == {0: "not_object", 1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object",
                   5: "unparsable", 6: "unparsable", 7: "unparsable"}
    assert backfill.watch_summary(msgs).count() == 0


def test_whitespace_around_an_object_is_fine(spark):
    rows = [(1, "10:00:01", "  \n" + post("swamp", "a") + "\n ")]
    msgs = messages(spark, rows)
    assert landing.bad_messages(msgs).count() == 0
    assert backfill.watch_summary(msgs).count() == 1


def test_equal_totals_share_evenly(spark):
    rows = [(i, "10:00:01", post("x", "a", [f"same{i:02d}"])) for i in range(11)]
    report = history.trending_report(backfill.hashtag_summary(messages(spark, rows)), "hashtag", "2017-05-12 10:00:30")
    assert [r["pct"] for r in report.collect()] == [10.0] * 10


def test_redelivered_message_counts_once(spark):
    rows = [(1, "10:00:01", post("swamp swamp", "a", ["Spark"]))]
    msgs = messages(spark, rows + rows)
    assert [r["total"] for r in backfill.watch_summary(msgs).collect()] == [2]
    assert [r["total"] for r in backfill.hashtag_summary(msgs).collect()] == [1]
    assert backfill.author_sample(msgs).count() == 1
