"""Record linkage: people who are registered under several patient ids.

Names are compared by edit distance among people born on one day, and birth
dates by their parts among people of one name. Neither compares everyone with
everyone: whatever two names of at most `MAX_EDITS` edits have in common is left
of both after as many deletions, so people meet under such shortened names; and
people of one name meet under two parts of their birth date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.graph import components

MAX_EDITS = 2
#: Characters from the start of a name that are shortened; the whole names are compared afterwards.
OPENING = 16


def name_key(full_name: Column) -> Column:
    """The name in lower case without any white space."""
    return F.regexp_replace(F.lower(full_name), r"[\s\p{Z}]+", "")


def shortened(name: Column) -> Column:
    """What can be left of the opening of a name after up to two deletions.

    All are cut to the length that two deletions leave of an opening, so that names agree that differ behind it only.
    """
    opening = F.substring(name, 1, OPENING)
    places = F.sequence(F.lit(1), F.char_length(opening))
    without = lambda text, i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    once = F.transform(places, lambda i: F.struct(i.alias("from"), without(opening, i).alias("left")))
    twice = F.flatten(F.transform(once, lambda o: F.transform(
        F.filter(places, lambda j: (j >= o["from"]) & (j < F.char_length(opening))), lambda j: without(o["left"], j))))
    every = F.concat(F.array(opening), F.transform(once, lambda o: o["left"]), twice)
    return F.array_distinct(F.transform(every, lambda v: F.substring(v, 1, OPENING - MAX_EDITS)))


def _similar_names(people: DataFrame) -> DataFrame:
    """Links between people of one birth date whose names are at most two edits apart; `people` are distinct by both."""
    keyed = people.select("node", "name", "birth_date", F.explode(shortened(F.col("name"))).alias("short")).select(
        "node", "name", F.xxhash64("birth_date", "short").alias("key"))
    other = keyed.select(F.col("node").alias("other"), F.col("name").alias("other_name"), "key")
    met = keyed.join(other, "key").where("node < other")
    return met.where(F.levenshtein("name", "other_name", MAX_EDITS) >= 0).select(F.col("node").alias("a"), F.col("other").alias("b"))


def _similar_dates(people: DataFrame) -> DataFrame:
    """Links between people of one name whose birth dates share two of year, month and day, each to the smallest id of its kind."""
    y, m, d = (part("birth_date") for part in (F.year, F.month, F.day))
    none = F.lit(None).cast("int")
    parts = [F.struct(y.alias("y"), m.alias("m"), none.alias("d")), F.struct(y.alias("y"), none.alias("m"), d.alias("d")),
             F.struct(none.alias("y"), m.alias("m"), d.alias("d"))]
    keyed = people.select("node", F.explode(F.array(*parts)).alias("part"), "name")
    # a name has one node per birth date, so at most some hundred share two parts of it
    first = keyed.groupBy("name", "part").agg(F.min("node").alias("first"), F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return first.select(F.explode("nodes").alias("a"), F.col("first").alias("b"))


def duplicate_patients(master: DataFrame) -> DataFrame:
    """`patient_id, person_id, nb_ids`: the smallest id of the same person, and how many ids that person has.

    Two ids are one person when the birth dates are equal and the names at most two edits apart, or the names
    are equal and the birth dates agree in two of year, month and day; links chain. Ids without a name or birth
    date stand alone. `master` has one row per patient id.
    """
    known = master.select("patient_id", "birth_date", name_key(F.col("full_name")).alias("name")).where("birth_date is not null and name <> ''")
    # people who agree in both are one node, however many they are
    people = known.groupBy("name", "birth_date").agg(F.min("patient_id").alias("node")).checkpoint()
    same = known.join(people, ["name", "birth_date"]).select(F.col("patient_id").alias("a"), F.col("node").alias("b"))
    groups = components(same.unionAll(_similar_names(people)).unionAll(_similar_dates(people)))
    persons = master.select("patient_id").join(groups, F.col("patient_id") == F.col("node"), "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("nb_ids")), "person_id").select("patient_id", "person_id", "nb_ids")
