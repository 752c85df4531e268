"""Licences of files: notices in their text, and what they inherit from the folders above.

A notice is a run of words, across line breaks, that is close to a template: both are sets of terms
weighted by their rarity among the files, compared by cosine.  Runs are as long as the template and
lie so that one of its heaviest terms is in its place.  A file without a notice of its own takes the
licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.license_texts import TEMPLATES
from shelfsync.session import work_root

#: Names of files whose licence holds for their folder and those below.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _constant(values: Sequence, kind: str = "string") -> Column:
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def _anchors(terms: Sequence[str], squares: Mapping[str, float], threshold: float) -> list[str]:
    """The heaviest terms: a text without any of them can't reach the threshold."""
    order = sorted(terms, key=lambda x: (-squares[x], x))
    total = sum(squares[x] for x in order)
    before = accumulate((squares[x] for x in order), initial=0.0)
    return [x for x, gone in zip(order, before, strict=False) if total - gone >= threshold**2 * total * (1 - 1e-9)]


def scan_licenses(files: DataFrame, templates: Sequence[Mapping[str, Sequence[str]]] = TEMPLATES, threshold: float = 0.8,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path``, ``license``, ``origin`` (notice or folder), ``score`` and ``folder`` of each file.

    ``templates`` are wordings by licence, in groups.  ``license`` is that of the template with the highest cosine of at least ``threshold`` in the first
    group that has one, ties to the longer template.  Paths are separated by slashes; ``folder`` is the
    one whose licence a file inherits.  All but the path are null if nothing is found.  A null text has
    no notice; a null path lies in no folder.  Every input row gives a row.
    """
    spark = files.sparkSession
    work_root(spark)
    wordings = [(-group, name, text) for group, names in enumerate(templates) for name, texts in names.items() for text in texts]
    table = F.array(*(F.struct(F.lit(g).alias("rank"), F.lit(n).alias("license"), F.lit(t).alias("text")) for g, n, t in wordings))
    # The templates' words are few, whatever the files: they go into the plan as constants.
    model = spark.range(1).select(F.inline(table)).select("rank", "license", _words(F.col("text")).alias("words")).collect()
    vocabulary = sorted({x for r in model for x in r["words"]})

    texts = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    known = F.array_intersect(_words(F.col("text")), _constant(vocabulary))
    counts = dict(map(tuple, texts.select(F.explode(known).alias("term")).groupBy("term").count().collect()))
    total = texts.count()
    squares = {x: (math.log((total + 1) / (counts.get(x, 0) + 1)) + 1) ** 2 for x in vocabulary}
    new = (math.log(total + 1) + 1) ** 2  # of a term that no template has
    weights = F.map_from_arrays(_constant(vocabulary), _constant([squares[x] for x in vocabulary], "double"))

    heavy = sorted({x for r in model for x in _anchors(list(dict.fromkeys(r["words"])), squares, threshold)})

    def weight(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda s, x: s + F.coalesce(weights[x], F.lit(new)))

    def template(r) -> Column:
        terms = list(dict.fromkeys(r["words"]))
        return F.struct(F.lit(r["rank"]).alias("rank"), F.lit(r["license"]).alias("license"), F.lit(len(r["words"])).alias("size"),
                        _constant(r["words"]).alias("words"), _constant(terms).alias("terms"), F.lit(sum(squares[x] for x in terms)).alias("square"),
                        _constant(_anchors(terms, squares, threshold)).alias("anchors"))

    def compare(t: Column, words: Column, at: Column) -> Column:
        """The run of words in which the one at ``at`` has the place that it has in the template."""
        start = at - F.array_position(t["words"], F.get(words, at)).cast("int") + 2
        run = F.array_distinct(F.slice(words, F.greatest(start, F.lit(1)), t["size"] + F.least(start, F.lit(1)) - 1))
        score = weight(F.array_intersect(run, t["terms"])) / F.sqrt(weight(run) * t["square"])
        return F.struct(t["rank"].alias("rank"), F.round(score, 6).alias("score"), t["size"].alias("size"), t["license"].alias("license"))

    def runs(words: Column, likely: Column) -> Column:
        places = lambda t: F.filter(F.transform(words, lambda x, i: F.when(F.array_contains(t["anchors"], x), i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(likely, lambda t: F.transform(places(t), lambda at: compare(t, words, at))))

    def notice(words: Column) -> Column:
        # No run of a text can be closer to a template than the terms that they share allow.
        shared = F.array_intersect(words, _constant(vocabulary))
        shared = F.transform(F.array(shared), lambda own: F.struct(own.alias("terms"), F.array_intersect(own, _constant(heavy)).alias("heavy")))
        likely = F.transform(shared, lambda own: F.filter(
            F.when(F.size(own["heavy"]) > 0, F.array(*map(template, model))),
            lambda t: F.arrays_overlap(t["anchors"], own["heavy"]) & (weight(F.array_intersect(t["terms"], own["terms"])) >= threshold**2 * t["square"] * (1 - 1e-9))))
        return F.array_max(F.filter(F.flatten(F.transform(likely, lambda found: runs(words, found))), lambda x: x["score"] >= threshold))

    name = F.element_at(F.split("path", "/"), -1)
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    # Inside a function of an array's element, the words are split once.
    found = F.get(F.transform(F.array(_words(F.col("text"))), notice), F.lit(0))
    own = texts.select("path", folder.alias("folder"), is_license.alias("is_license"), found.alias("notice")).checkpoint()

    granted = own.where("is_license and notice is not null").groupBy("folder").agg(F.max("notice").alias("notice")).withColumnRenamed("folder", "above")
    # Each folder looks upwards once, however many files it has.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    steps = own.where("notice is null and folder is not null").select("folder").distinct().select("folder", F.inline(above))
    nearest = steps.join(granted, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "notice")).alias("from"))
    out = own.join(nearest, "folder", "left")
    inherited = F.col("notice").isNull() & F.col("from").isNotNull()
    found = F.coalesce("notice", "from.notice")
    return out.select("path", found["license"].alias("license"), F.when(inherited, "folder").when(F.col("notice").isNotNull(), "notice").alias("origin"),
                      found["score"].alias("score"), F.when(inherited, F.col("from.above")).alias("folder"))
