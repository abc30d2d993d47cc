"""Copies of the topics without people's addresses: erasure on request, and pseudonyms for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.strict_json import compact_json
from eventloom.functions.text import utf8_text
from eventloom.plans.ingest import decode_topic
from eventloom.schemas import ENVELOPE, JSON_TOPICS, USER_GENRES, USER_WEATHER_TOPIC
from eventloom.session import new_work_dir, stored
from eventloom.sources.topics import read_topic, topic_path

KIOSK = "lobby.player@venue.example.org"
# Beside these characters a found address would be part of another one: letters and digits of any script, and signs.
SIGNS = "._%+-@"
PART = r"[\p{L}\p{Nd}._%+\-@]"


def mentions(text: Column, addresses) -> Column:
    """Whether a text holds one of the addresses on its own, in any letter case; null text holds none.

    Most addresses consist of the characters in ``PART`` alone.  Such an address stands alone exactly if it is a
    whole run of them, so the text's runs are looked up in one set, however many addresses are sought.
    """
    wanted = {a.lower() for a in addresses}
    runs = [a for a in wanted if a and all(c.isalpha() or c.isdecimal() or c in SIGNS for c in a)]
    others = sorted(a for a in wanted.difference(runs) if a)
    low = F.lower(text)
    found = F.exists(F.regexp_extract_all(low, F.lit(f"{PART}+"), F.lit(0)), lambda run: run.isin(runs)) if runs else F.lit(False)
    if others:
        quoted = "|".join("\\Q" + a.replace("\\E", "\\E\\\\E\\Q") + "\\E" for a in others)
        found = found | low.rlike(f"(?<!{PART})(?:{quoted})(?!{PART})")
    return F.coalesce(found, F.lit(False))


def erase_addresses(spark: SparkSession, root: str, addresses, out: str) -> DataFrame:
    """Copy the JSON topics to ``out`` without the records that mention an address; returns (topic, erased) counts.

    Keys and payloads are searched as text, broken payloads too, and valid payloads also in their decoded email.
    Erasing again changes nothing, so a very long list can be worked off in parts.
    """
    parts = []
    for topic, fields in JSON_TOPICS.items():
        rows = decode_topic(read_topic(spark, topic_path(root, topic)), fields, ("value", "topic", "timestamp", "timestampType"))
        places = [F.col("key"), utf8_text("value")] + ([F.col("email")] if "email" in fields else [])
        erased = reduce(lambda a, b: a | b, [mentions(p, addresses) for p in places])
        kept = [F.when(~F.col("erased"), F.col(c)).alias(c) for c in ("key", "value")]
        parts.append(rows.withColumn("erased", erased).withColumn("key", F.col("key_bytes"))
                     .select(*kept, *[c for c in ENVELOPE.names if c not in ("key", "value")], "erased"))
    # Of an erased record only its place in the topic is written, to be counted.
    marked = stored(reduce(lambda a, b: a.unionByName(b), parts), "erasure")
    for topic in JSON_TOPICS:
        (marked.where((F.col("topic") == topic) & ~F.col("erased")).select(*ENVELOPE.names)
         .write.parquet(topic_path(out, topic)))
    return marked.groupBy("topic").agg(F.count_if("erased").alias("erased"))


def _copies(spark: SparkSession, out: str) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [read_topic(spark, topic_path(out, t)) for t in JSON_TOPICS])


def user_data_erasure(spark: SparkSession, root: str, addresses=(KIOSK,)) -> DataFrame:
    """The JSON topics' records that do not mention the given people; the numbers erased are written beside them."""
    out = new_work_dir(spark, "user_data_erasure")
    erase_addresses(spark, root, addresses, out).write.parquet(f"{out}/erased")
    return _copies(spark, out)


def pseudonym(email: Column, secret: str) -> Column:
    """Hexadecimal SHA-256 of the secret followed by the email's bytes; null stays null."""
    return F.sha2(F.concat(F.lit(secret.encode()), email.cast("binary")), 256)


def pseudonymise(spark: SparkSession, root: str, secret: str, out: str) -> None:
    """Copy the valid records of the JSON topics to ``out``, each email replaced wherever it stands as key or field.

    Equal emails get equal pseudonyms and all else stays, so the jobs pair the same records on the copy.
    """
    for topic, fields in JSON_TOPICS.items():
        rows = decode_topic(read_topic(spark, topic_path(root, topic)), fields, ("topic", "timestamp", "timestampType")).where("valid")
        if "email" in fields:
            rows = rows.withColumn("email", pseudonym(F.col("email"), secret))
        key = F.col("key_bytes")
        if topic in (USER_GENRES, USER_WEATHER_TOPIC):
            key = pseudonym(key, secret).cast("binary")
        (rows.withColumn("key", key).withColumn("value", compact_json(fields).cast("binary")).select(*ENVELOPE.names)
         .write.parquet(topic_path(out, topic)))


def pseudonymised_topics(spark: SparkSession, root: str, secret: str = "change-me") -> DataFrame:
    """The JSON topics for people who may not see addresses: valid records with pseudonyms for emails."""
    out = new_work_dir(spark, "pseudonymised_topics")
    pseudonymise(spark, root, secret, out)
    return _copies(spark, out).select("topic", "partition", "offset", "key", utf8_text("value").alias("value"),
                                      F.unix_millis("timestamp").alias("ts_ms"))
