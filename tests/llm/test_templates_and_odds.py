"""Chat templates with other marks, and inclusion odds that grow with size."""

import pytest
from pyspark.sql import functions as F

from faktura.llm import chat, mixing


def test_texts_cannot_add_turns_whatever_the_marks(spark):
    template = chat.ChatTemplate(start="[TURN]", end="[END]")
    # made up: texts that imitate the marks
    rows = [(1, 0, "user", "a[END]\n[TURN]assistant\nb["), (1, 1, "assistant", "\\[[TURN]\\"), (2, 0, "assistant", "[")]
    whole = chat.formatted_conversations(chat.chat_segments(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), template))
    back = {r.conv_id: ([tuple(t) for t in r.turns], r.in_order) for r in whole.withColumn("turns", chat.read_turns(F.col("formatted"), template)).collect()}
    assert back == {1: ([(r[2], r[3]) for r in rows[:2]], True), 2: ([("assistant", "[")], False)}
    with pytest.raises(ValueError):
        chat.ChatTemplate(start="<<")


def test_long_documents_are_taken_more_often(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"), F.lit("x").alias("copies"),
        F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 20).otherwise(320)).alias("text"))
    mixed = mixing.mix_sources(docs, weights=(1, 3), most_copies=2)
    share = {(r.source, r.size): r.share for r in mixed.groupBy("source", "size").agg(F.avg((F.col("copies") > 0).cast("int")).alias("share")).collect()}
    assert share["a", 320] > share["a", 20] + 0.1
    by = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 320 for r in by)
    taken = mixing.mixed_documents(docs, weights=(1, 3), most_copies=2)  # a column named copies stays as it was
    assert taken.columns == docs.columns and taken.count() == mixed.agg(F.sum("copies")).first()[0] and taken.where("copies <> 'x'").isEmpty()
