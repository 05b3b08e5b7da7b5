"""Small message logs built by the tests.

All posts, names and texts here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trendwell.sources.tables import MESSAGES_SCHEMA

NBSP = " "


def post(text=None, name=None, tags=None, status_id=None, **extra) -> str:
    """A post value as the sample endpoint sends it, indented by six spaces."""
    doc = {}
    if status_id is not None:
        doc["id"] = status_id
    if text is not None:
        doc["text"] = text
    if name is not None:
        doc["user"] = {"screen_name": name}
    if tags is not None:
        doc["entities"] = {"hashtags": [{"text": t, "indices": [0, 1]} for t in tags]}
    doc.update(extra)
    return json.dumps(doc, indent=6)


def at(day: str, clock: str) -> datetime:
    return datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=timezone.utc)


# The nine-message log of 2017-05-12: (seq, arrival time, value).
GOLDEN_DAY = "2017-05-12"
GOLDEN = [
    (1, "12:59:10", post("Trump early", "ana", ["Early"])),
    (2, "12:59:45", post("RT Drain the swamp", "bob", ["Spark", "Kafka"])),
    (3, "13:30:01", post("trump TRUMP Trump, #MAGA", "ana", ["MAGA"])),
    (4, "13:30:02", json.dumps({"delete": {"status": {"id": 1}}}, indent=6)),
    (5, "13:30:03", post("ÉL está" + NBSP + "aquí swamp", "Ana", ["AI", "Spark"])),
    (6, "13:30:29", post("  trump\tdatos\ndatos ", "ana", ["spark"])),
    (7, "13:59:30", post("the of de", "bob", [])),
    (8, "13:59:59", post("datos swamp", "cy", ["Spark"])),
    (9, "14:00:00", post("impeach", "cy", ["Late"])),
]
GOLDEN_AS_OF = "2017-05-12 14:00:00"


def messages(spark: SparkSession, rows, day: str = GOLDEN_DAY, topics=("trends_in", "people_in")) -> DataFrame:
    """The rows on every topic in ``topics``, as a landed message log."""
    data = [(seq, topic, at(day, clock), value) for topic in topics for seq, clock, value in rows]
    return spark.createDataFrame(data, MESSAGES_SCHEMA)


def golden_messages(spark: SparkSession) -> DataFrame:
    return messages(spark, GOLDEN)
