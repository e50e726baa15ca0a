"""Controls for case-control studies: each case gets a comparable patient of its own.

Cases and controls are counted by gender, state and age. The counts, a few
hundred numbers per gender and state, decide how many cases of one age get
controls of which age; ranks within each age then say who gets whom, by an
ordinary join. No task sees the patients of a whole state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_YEARS = 2
GROUP = ("gender", "state")


def assign(counts: pd.DataFrame, years: int) -> list[tuple[int, int, int, int, int]]:
    """Case age, control age, first case, first control and number of pairs, from `age, cases, controls` of one group.

    The youngest cases choose first and take the youngest controls that fit. All cases accept equally many years,
    so no other choice serves more of them.
    """
    left = {int(age): int(n) for age, n in zip(counts["age"], counts["controls"], strict=True)}
    taken, pairs = dict.fromkeys(left, 0), []
    for age, cases in sorted(zip(counts["age"].astype(int), counts["cases"].astype(int), strict=True)):
        served = 0
        for other in range(age - years, age + years + 1):
            if n := min(cases - served, left.get(other, 0)):
                pairs.append((age, other, served, taken[other], n))
                served, taken[other], left[other] = served + n, taken[other] + n, left[other] - n
    return pairs


def matched_controls(patients: DataFrame, years: int = MOST_YEARS) -> DataFrame:
    """`patient_id, age, control_id, control_age` of each patient with diabetes; the last two are NULL for those without a control.

    A control has no diabetes, the same gender and state, and an age at most `years` apart. It serves one case, and
    as many cases as possible get one. Within an age, ids decide, so the pairs are the same on every run.
    """
    usable = patients.where("gender is not null and state is not null and age is not null")
    ranked = usable.select("patient_id", *GROUP, "age", "diabetes", (F.row_number().over(
        Window.partitionBy(*GROUP, "age", "diabetes").orderBy("patient_id")) - 1).cast("long").alias("place")).checkpoint()
    counts = ranked.groupBy(*GROUP, "age").agg(F.count_if("diabetes").alias("cases"), F.count_if(~F.col("diabetes")).alias("controls"))

    def assigned(group: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(assign(group, years), columns=["age", "control_age", "first", "control_first", "n"], dtype="int64")
        return found.assign(gender=group["gender"].iloc[0], state=group["state"].iloc[0])

    spans = counts.groupBy(*GROUP).applyInPandas(assigned, "gender string, state string, age long, control_age long, first long, control_first long, n long")
    per_age = spans.groupBy(*GROUP, "age").agg(F.collect_list(F.struct("first", "n", "control_age", "control_first")).alias("spans"))  # one for each control age
    own = F.get(F.filter("spans", lambda s: (F.col("place") >= s["first"]) & (F.col("place") < s["first"] + s["n"])), 0)
    cases = ranked.where("diabetes").join(per_age, [*GROUP, "age"], "left").select(
        "patient_id", *GROUP, "age", own["control_age"].alias("_age"), (own["control_first"] + F.col("place") - own["first"]).alias("_place"))
    controls = ranked.where("not diabetes").select(*[F.col(c).alias(f"_{c}") for c in (*GROUP, "age", "place")], F.col("patient_id").alias("control_id"))
    same = (cases["gender"] == controls["_gender"]) & (cases["state"] == controls["_state"]) & (cases["_age"] == controls["_age"]) & (cases["_place"] == controls["_place"])
    return cases.join(controls, same, "left").select("patient_id", "age", "control_id", F.when(F.col("control_id").isNotNull(), cases["_age"]).alias("control_age"))
