"""Merged summary files, lasting table names, and what one micro-batch reads."""

from __future__ import annotations

import pytest
from fixtures import messages, post

from trendwell.sources.stored import read_if_stored
from trendwell.streaming import compaction, ingest, named

# made-up posts on two days, the first of which is over
FIRST = [(1, "10:00:01", post("swamp", "ana")), (2, "10:00:02", post("drain", "ana")), (3, "23:59:50", post("swamp", "bo"))]
SECOND = [(4, "10:00:03", post("swamp", "ana")), (5, "10:20:00", post("drain", "cy"))]
LATE = [(6, "10:00:04", post("swamp", "dee"))]


@pytest.fixture()
def people(spark, scratch):
    folders = ingest.IngestFolders(f"{scratch}/people")
    handle = ingest.people_consumer(folders)

    def send(rows, epoch):
        handle(ingest.decoded_stream(messages(spark, rows, topics=("people_in",))), epoch)

    send(FIRST, 0)
    send(SECOND, 1)
    return folders, send


def _rows(spark, folders):
    return sorted(map(str, ingest.people_tables(spark, folders).collect()))


def test_merging_keeps_every_row(spark, people):
    folders, send = people
    before = _rows(spark, folders)
    report = {r["summary"]: (r["batches"], r["row_count"], r["occurrences"], r["files_before"], r["files_after"]) for r in compaction.compact(spark, [folders]).collect()}
    assert report == {"author": (2, 4, None, 2, 1), "watch": (2, 3, 4, 2, 1)}
    assert _rows(spark, folders) == before
    again = compaction.compact(spark, [folders]).collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in again) and len(again) == 2
    assert compaction.replaced_files(spark, folders).count() == 4
    # a late message still changes its batch, and a repeated micro-batch changes nothing
    send(SECOND, 1)
    assert _rows(spark, folders) == before
    send(LATE, 2)
    late = _rows(spark, folders)
    assert len(late) == len(before) + 1
    compaction.compact(spark, [folders])
    assert _rows(spark, folders) == late


@pytest.mark.parametrize("step", ["write_partitioned", "set_aside"])
def test_a_stop_midway_loses_nothing(spark, people, monkeypatch, step):
    folders, _ = people
    before = _rows(spark, folders)

    def stop(*args):
        if step == "set_aside" and args[1] != "merged":
            return original(*args)
        raise RuntimeError("stopped")

    original = getattr(compaction, step)
    with monkeypatch.context() as m:
        m.setattr(compaction, step, stop)
        with pytest.raises(RuntimeError):
            compaction.compact(spark, [folders])
    assert _rows(spark, folders) == before
    compaction.compact(spark, [folders])
    assert _rows(spark, folders) == before
    assert {r["files_after"] for r in compaction.compact(spark, [folders]).collect()} == {1}


def test_names_show_the_published_run(spark, people, scratch):
    folders, send = people
    none = ingest.IngestFolders(f"{scratch}/none")
    named.publish(spark, none, folders, "test_names")
    counts = "SELECT screenname, count(*) FROM test_names.users GROUP BY 1 ORDER BY 1"
    assert [tuple(r) for r in spark.sql(counts).collect()] == [("ana", 3), ("bo", 1), ("cy", 1)]
    assert spark.sql("SELECT sum(total) FROM test_names.keywordsspecific WHERE keyword = 'swamp'").first()[0] == 3
    assert spark.table("test_names.hashtag").columns == ["hashtag", "hora", "total"] and spark.table("test_names.keywords").count() == 0
    second = ingest.IngestFolders(f"{scratch}/second")
    ingest.people_consumer(second)(ingest.decoded_stream(messages(spark, LATE, topics=("people_in",))), 0)
    assert spark.sql(counts).count() == 3
    named.publish(spark, none, second, "test_names")
    assert [tuple(r) for r in spark.sql(counts).collect()] == [("dee", 1)]
    compaction.compact(spark, [folders])
    named.publish(spark, none, folders, "test_names")
    assert spark.sql(counts).count() == 3


def test_a_micro_batch_opens_only_files_of_its_times(spark, people):
    folders, send = people
    for i in range(4):
        send([(20 + i, f"10:{30 + i}:00", post("swamp", "eve"))], 2 + i)
    ten = 1494583230  # the batch that ends at 10:00:30
    read = ingest._staged(spark, folders, {0: ingest.Span(ten, ten)})
    assert {r["run"] for r in read.select("run").distinct().collect()} == {"e000000000000", "e000000000001"}
    scanned = read.select("_metadata.file_path").distinct().count()
    assert scanned < read_if_stored(spark, folders.staged).select("_metadata.file_path").distinct().count()


def test_appends_are_landed_by_several_tasks(spark, scratch):
    # made-up posts in two files
    rows = [(i, f"{10 + i}:00:00", post("swamp", "ana")) for i in range(8)]
    for part in (rows[::2], rows[1::2]):
        messages(spark, part, topics=("people_in",)).coalesce(1).write.mode("append").parquet(f"{scratch}/stream_messages.parquet")
    compaction.compact_summary_tables(spark, scratch, 2, f"{scratch}/work")
    log = spark.read.parquet(f"{scratch}/work/log")
    assert log.count() == 8 and log.select("_metadata.file_path").distinct().count() == 4
