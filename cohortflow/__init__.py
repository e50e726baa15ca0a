"""cohortflow: a Spark engine for clinical cohort analytics over FHIR records.

The package turns landed FHIR R4 bundle documents and a lab/device observation
feed into typed resource tables, a one-row-per-Patient dataset with chronic
condition flags, latest measurements and an illustrative cardio-metabolic risk
score, and the prevalence, risk and cohort reports built on that dataset.

The risk score is a teaching device. It is not a validated clinical instrument.
"""

__version__ = "0.1.0"
