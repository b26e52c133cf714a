"""Find licence notices in texts with a trained classifier.

A notice is a line, or several lines in a row over which it is wrapped, that
repeats enough of a known notice or is just the title of a licence. Lines that
qualify on their own come first; of overlapping wrapped passages the one that
repeats most counts, then the shortest. A line without words ends a passage.

Each such passage is scored by a sparse logistic regression over its words and
word pairs, with one class per licence family and one for all other text. The
model learns from the known notices with words left out at random, and from
the ordinary lines of half of the corpus. How sure it must be to name a licence
is set on the ordinary lines of the other half.

Since a notice must repeat ``TEMPLATE_SHARE`` of a known one, it must hold one
of a few words of it. Passages without any of these words cannot qualify and
are not compared, which changes no result. For the same reason the classifier
only has to tell notices from ordinary lines that hold such a word.

All of it is DataFrame work; no row leaves the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faktura.llm.licence_texts import FOREIGN_WORDS, LICENCE_TEXTS, LICENCE_TITLES, NAMING_WORDS
from faktura.llm.numbering import uniform
from faktura.operators.ordered import ensure_checkpoint_dir

FAMILIES = tuple(sorted(LICENCE_TEXTS))
OTHER = len(FAMILIES)          # class of all other text
DIMENSIONS = 1 << 13
VARIANTS = 40                  # damaged copies of each notice
KEPT_WORDS = 0.9
FALSE_ALARMS = 0.001           # share of all lines that may pass the classifier though ordinary
TEMPLATE_SHARE = 0.7           # of a known notice's word pairs
WRAPPED_LINES = 16             # lines of a wrapped notice, at most: the longest one in columns of 25
WRAPPED_LENGTH = 2 * max(len(t) for texts in LICENCE_TEXTS.values() for t in texts)  # between its first and last line, with indents


@dataclass(frozen=True)
class LicenceModel:
    classifier: LogisticRegressionModel
    sure: float                # least probability that names a licence


def words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _known_words(text: str) -> list[str]:
    """``words`` of a known notice."""
    return re.findall(r"[^\W_]+", text.lower())


def _known_pairs(text: str) -> list[str]:
    own = _known_words(text)
    return sorted({f"{a} {b}" for a, b in zip(own, own[1:])})


def telling_words() -> list[str]:
    """Words of which a paragraph must hold one to repeat ``TEMPLATE_SHARE`` of
    any known notice: of each notice the longest ones, until the word pairs
    without them are too few. A title must be there as a whole, so one is enough."""
    telling = {max(_known_words(t), key=len) for titles in LICENCE_TITLES.values() for t in titles}
    for text in (t for texts in LICENCE_TEXTS.values() for t in texts):
        own = _known_words(text)
        pairs, chosen = set(zip(own, own[1:])), []
        for word in sorted(set(own), key=lambda w: (-len(w), w)):
            if sum(not set(chosen) & set(p) for p in pairs) < TEMPLATE_SHARE * len(pairs):
                break
            chosen.append(word)
        telling.update(chosen)
    return sorted(w for w in telling if not any(other != w and other in w for other in telling))


def may_tell(text: Column) -> Column:
    """Whether the text holds one of the telling words."""
    def any_of(lower: Column) -> Column:
        return reduce(lambda found, word: found | F.contains(lower, F.lit(word)), telling_words(), F.lit(False))

    # an array of one, so that the text is lower-cased once for all words
    return F.coalesce(F.exists(F.array(F.lower(text)), any_of), F.lit(False))


def word_pairs(word: Column) -> Column:
    return F.zip_with(F.slice(word, 1, F.greatest(F.size(word) - 1, F.lit(0))), F.slice(word, 2, F.greatest(F.size(word), F.lit(1))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def paragraphs(documents: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, line)`` of every line."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))


def _features(rows: DataFrame) -> DataFrame:
    terms = rows.withColumn("terms", F.concat("words", word_pairs(F.col("words"))))
    return HashingTF(numFeatures=DIMENSIONS, binary=True, inputCol="terms", outputCol="features").transform(terms)


def _notices(spark: SparkSession) -> DataFrame:
    """``(label, title, words)`` of every known notice and title."""
    known = [F.struct(F.lit(float(i)).alias("label"), F.lit(texts is LICENCE_TITLES).alias("title"), F.lit(text).alias("text"))
             for texts in (LICENCE_TEXTS, LICENCE_TITLES) for i, f in enumerate(FAMILIES) for text in texts[f]]
    rows = spark.range(1).select(F.explode(F.array(*known)).alias("n")).select("n.*")
    return rows.select("label", "title", words(F.col("text")).alias("words"))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _quoted(word: Column) -> Column:
    """The distinct word pairs that stand in any known notice."""
    known = sorted({p for texts in LICENCE_TEXTS.values() for t in texts for p in _known_pairs(t)})
    return F.array_intersect(word_pairs(word), _strings(known))


def _template_shares(word: Column, quoted: Column) -> Column:
    """Per family, the largest share of a known notice that the words repeat;
    1 if they are a title and nothing else. A notice counts only if all its naming
    words are there, and a family only if no word tells a similar licence."""
    def share(family: str, text: str) -> Column:
        own = _known_pairs(text)
        repeated = F.size(F.array_intersect(_strings(own), quoted)) / F.lit(len(own))
        naming = sorted(set(NAMING_WORDS[family]) & set(_known_words(text)))
        complete = reduce(lambda found, name: found & F.array_contains(word, name), naming, F.lit(True))
        foreign = F.arrays_overlap(word, _strings(list(FOREIGN_WORDS[family]))) if FOREIGN_WORDS[family] else F.lit(False)
        return F.when(repeated < TEMPLATE_SHARE, repeated).when(complete & ~foreign, repeated).otherwise(0.0)

    def titled(family: str) -> Column:
        return F.array_join(word, " ").isin([" ".join(_known_words(t)) for t in LICENCE_TITLES[family]]).cast("double")

    return F.array(*[F.greatest(titled(f), *[share(f, t) for t in LICENCE_TEXTS[f]]) for f in FAMILIES])


def stating_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, words, shares)`` of the lines and wrapped passages
    that repeat enough of a known notice; ``paragraph`` is the first line."""
    marked = F.transform(F.split("text", "\n"), lambda line: F.struct(
        line.alias("line"), may_tell(line).alias("tells"), line.rlike(r"[\p{L}\p{N}]").alias("worded"), F.length(line).alias("length")))
    told = documents.where(may_tell(F.col("text"))).select("doc_id", F.monotonically_increasing_id().alias("row"), marked.alias("lines"))

    def may_state(i: Column, n: Column) -> Column:
        span = F.slice("lines", i + 1, n)
        between = F.aggregate(F.slice("lines", i + 2, F.greatest(n - 2, F.lit(0))), F.lit(0), lambda total, x: total + x["length"])
        return F.exists(span, lambda x: x["tells"]) & ((n == 1) | (F.forall(span, lambda x: x["worded"]) & (between <= WRAPPED_LENGTH)))

    def starting_at(i: Column) -> Column:
        lengths = F.filter(F.sequence(F.lit(1), F.least(F.lit(WRAPPED_LINES), F.size("lines") - i)), lambda n: may_state(i, n))
        return F.transform(lengths, lambda n: F.struct(
            i.alias("paragraph"), n.alias("n"), F.array_join(F.slice("lines", i + 1, n)["line"], "\n").alias("passage")))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.size("lines") - 1), starting_at))
    spans = told.select("doc_id", "row", F.explode(every).alias("span")).select("doc_id", "row", "span.*")
    spans = spans.select("doc_id", "row", "paragraph", "n", words(F.col("passage")).alias("words")).withColumn("quoted", _quoted(F.col("words")))
    spans = spans.withColumn("shares", _template_shares(F.col("words"), F.col("quoted"))).where(F.array_max("shares") >= TEMPLATE_SHARE)

    # singles first, then by share and length; each is taken unless it overlaps one taken before
    order = F.struct((F.col("n") > 1).alias("wrapped"), (-F.array_max("shares")).alias("less"), "n", "paragraph", "words", "shares")
    found = spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(order)).alias("found"))
    single = F.filter("found", lambda s: ~s["wrapped"])
    taken = F.aggregate(F.filter("found", lambda s: s["wrapped"]), single, lambda before, s: F.when(
        F.exists(before, lambda b: (b["paragraph"] < s["paragraph"] + s["n"]) & (s["paragraph"] < b["paragraph"] + b["n"])), before)
        .otherwise(F.concat(before, F.array(s))))
    return found.select("doc_id", F.explode(taken).alias("s")).select("doc_id", "s.paragraph", "s.words", "s.shares")


def ordinary_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, words)`` of every line with a telling word that neither repeats half
    of what a notice must nor consists of pieces of one, as the lines of a wrapped
    notice do."""
    told = paragraphs(documents.where(may_tell(F.col("text")))).where(may_tell(F.col("line")))
    quoted = told.select("doc_id", words(F.col("line")).alias("words")).withColumn("quoted", _quoted(F.col("words")))
    stated = F.greatest(F.array_max(_template_shares(F.col("words"), F.col("quoted"))), F.size("quoted") / F.size("words"))
    return quoted.where(stated < TEMPLATE_SHARE / 2).select("doc_id", "words")


def _least_certainty(classifier: LogisticRegressionModel, unseen: DataFrame, lines: int) -> float:
    """The probability that at most ``FALSE_ALARMS`` of ``lines`` exceed; ``unseen`` are the
    ordinary ones among them that can pass at all."""
    doubt = classifier.transform(_features(unseen)).select((1 - vector_to_array("probability")[OTHER]).alias("p")).checkpoint()
    allowed = FALSE_ALARMS * lines / max(1, doubt.count())
    limit = doubt.agg(F.percentile_approx("p", F.lit(max(0.0, 1 - allowed)), F.lit(100_000))).first()[0]
    return min(max(0.5, limit or 0.0), 0.9)


def fit(documents: DataFrame) -> LicenceModel:
    """Fit on damaged notices and on the ordinary lines of every other document; those
    of the rest only set how sure the model must be."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    other = ordinary_lines(documents).withColumn("unseen", unseen).checkpoint()
    damaged = _notices(spark).crossJoin(F.broadcast(spark.range(VARIANTS))).select(
        "label", F.filter("words", lambda w, i: F.col("title") | (F.col("id") == 0) | (uniform("id", "words", i, seed=3) < KEPT_WORDS)).alias("words"))
    # a text without words is ordinary too, so that the class exists in every corpus
    blank = spark.range(1).select(F.lit(float(OTHER)).alias("label"), F.array().cast("array<string>").alias("words"))
    rows = damaged.unionByName(blank).unionByName(other.where("not unseen").select(F.lit(float(OTHER)).alias("label"), "words"))
    classifier = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=2e-4, maxIter=60).fit(_features(rows))
    lines = documents.where(unseen).agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 0
    return LicenceModel(classifier, _least_certainty(classifier, other.where("unseen"), lines))


def licence_notices(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """``(doc_id, paragraph, family, probability, template_share)`` of every
    passage that states a licence; ``paragraph`` is its first line, counted from
    0. Null and empty texts have none, repeated rows each have their own."""
    scored = model.classifier.transform(_features(stating_passages(documents)))
    chances = F.slice(vector_to_array("probability"), 1, OTHER)
    named = scored.select("doc_id", "paragraph", "shares", chances.alias("chances")) \
        .where(F.aggregate("chances", F.lit(0.0), lambda s, x: s + x) >= model.sure)
    best = F.array_position("chances", F.array_max("chances")).cast("int")
    return named.select("doc_id", "paragraph", best.alias("best"), F.array_max("chances").alias("probability"), "shares").select(
        "doc_id", "paragraph", F.array(*[F.lit(f) for f in FAMILIES])[F.col("best") - 1].alias("family"), "probability",
        F.col("shares")[F.col("best") - 1].alias("template_share")).where(F.col("template_share") >= TEMPLATE_SHARE)
