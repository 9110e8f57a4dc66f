"""Known places named in the text of listings that have no location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.publishing import terms


def locate_listings(catalog: DataFrame) -> DataFrame:
    """Places of other listings that the title or description of listings without a location names.

    Texts are compared word by word, whatever their case and punctuation.  All runs of words
    as long as some known place are joined with the places, so neither side has to fit in
    memory.  A place inside a longer one that is named there does not count.  ``place`` is the
    one named first, the title before the description; ``places`` are all of them.
    """
    place_words = terms(F.coalesce("location", F.lit("")))
    known = catalog.select(place_words.alias("words")).filter(F.size("words") > 0)
    places = known.select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("n")).distinct()
    lengths = places.agg(F.sort_array(F.collect_set("n"))).first()[0]  # a handful of numbers
    unplaced = catalog.filter(F.size(place_words) == 0).select("id", "source_name", "title", "description")

    fields = [F.struct(F.lit(i).alias("field"), terms(F.coalesce(c, F.lit(""))).alias("words")) for i, c in enumerate(["title", "description"])]
    texts = unplaced.select("id", F.inline(F.array(*fields))).withColumn("n", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("n") + 1),
        lambda at: F.struct(at.alias("at"), F.array_join(F.slice("words", at, F.col("n")), " ").alias("phrase")),
    )
    named = texts.filter("n <= size(words)").select("id", "field", "n", F.inline(runs)).join(places.select("phrase"), "phrase")

    # earlier and longer ones come first, so one that reaches as far encloses this one
    before = Window.partitionBy("id", "field").orderBy("at", F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.col("at") + F.col("n")).over(before)
    outer = named.withColumn("enclosed", F.coalesce(reach >= F.col("at") + F.col("n"), F.lit(False))).filter("not enclosed")
    found = outer.groupBy("id").agg(
        F.min_by("phrase", F.struct("field", "at")).alias("place"), F.sort_array(F.collect_set("phrase")).alias("places")
    )
    return unplaced.join(found, "id", "left").select(
        "id", "source_name", "title", "place", F.coalesce("places", F.array().cast("array<string>")).alias("places")
    )
