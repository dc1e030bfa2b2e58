"""Dashboard data: metric datasets over the gold tables and the widget queries.

A ``MetricDataset`` names dimension and measure expressions over a source
DataFrame. A widget query filters on dimensions (which need not be
returned), then either returns the chosen fields row by row
(``disaggregated``) or groups by them and evaluates measures. Every dataset
exposes each gold column as a dimension and ``count`` = ``COUNT(*)``.

Drawing is out of scope; each widget is a function returning its data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.filters import exclude_values, keep_range

# Smallest group a bar chart shows, per panel.
DIAGNOSIS_MIN_CASES = 3000
DISCHARGE_MIN_CASES = 2000

# Labels left out of the discharge and admission type panels.
DISCHARGE_EXCLUDED = ("NULL",)
ADMISSION_TYPE_EXCLUDED = ("Trauma Center", "Not Mapped", "NULL", "Not Available")


@dataclass
class MetricDataset:
    name: str
    source: DataFrame
    dimensions: dict[str, Column] = field(default_factory=dict)
    measures: dict[str, Column] = field(default_factory=dict)

    @classmethod
    def over(cls, name: str, df: DataFrame) -> MetricDataset:
        """Every column of ``df`` as a dimension, and the ``count`` measure."""
        return cls(
            name=name,
            source=df,
            dimensions={c: F.col(c) for c in df.columns},
            measures={"count": F.count(F.lit(1))},
        )

    def query(
        self,
        fields: Sequence[str] = (),
        measures: Mapping[str, Column] | Sequence[str] = (),
        filters: Sequence = (),
        disaggregated: bool = False,
    ) -> DataFrame:
        """Apply ``filters`` (functions of a DataFrame or Columns), then project or aggregate."""
        rows = self.source.select(*[e.alias(n) for n, e in self.dimensions.items()])
        for f in filters:
            rows = f(rows) if callable(f) else rows.filter(f)
        if disaggregated:
            return rows.select(*fields)
        if not isinstance(measures, Mapping):
            measures = {m: self.measures[m] for m in measures}
        aggs = [e.alias(n) for n, e in measures.items()]
        return rows.groupBy(*fields).agg(*aggs) if fields else rows.agg(*aggs)


def datasets(gold_tables: Mapping[str, DataFrame]) -> dict[str, MetricDataset]:
    return {name: MetricDataset.over(name, df) for name, df in gold_tables.items()}


def kpi_total_patients(summary: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmissions_summary", summary)
    return ds.query(measures={"total_patients": F.sum("total_patients")})


def kpi_total_encounters(summary: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmissions_summary", summary)
    return ds.query(measures={"total_encounters": F.sum("total_encounters")})


def kpi_avg_stay(summary: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmissions_summary", summary)
    return ds.query(measures={"avg_length_of_stay": F.sum("avg_length_of_stay")})


def kpi_readmission_rate(summary: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmissions_summary", summary)
    return ds.query(measures={"readmission_rate_30d": F.sum("readmission_rate_30d")})


def panel_distribution(distribution: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmission_distribution", distribution)
    return ds.query(["readmitted", "percentage"], disaggregated=True)


def panel_age(by_age: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmission_by_age", by_age)
    return ds.query(["age_bucket", "readmission_rate"], disaggregated=True)


def panel_diagnosis(by_diagnosis: DataFrame, min_cases: int = DIAGNOSIS_MIN_CASES) -> DataFrame:
    ds = MetricDataset.over("readmission_by_diagnosis", by_diagnosis)
    return ds.query(
        ["diag_1", "readmission_rate"],
        filters=[lambda d: keep_range(d, "total_cases", lo=min_cases)],
        disaggregated=True,
    )


def panel_los(by_los: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmission_by_los", by_los)
    return ds.query(["los_bucket", "readmission_rate"], disaggregated=True)


def panel_discharge(by_discharge: DataFrame, min_cases: int = DISCHARGE_MIN_CASES) -> DataFrame:
    ds = MetricDataset.over("readmission_by_discharge", by_discharge)
    return ds.query(
        ["discharge_disposition", "readmission_rate"],
        filters=[
            lambda d: keep_range(d, "total_cases", lo=min_cases),
            lambda d: exclude_values(d, "discharge_disposition", DISCHARGE_EXCLUDED),
        ],
        disaggregated=True,
    )


def panel_admission_type(by_admission_type: DataFrame) -> DataFrame:
    ds = MetricDataset.over("readmission_by_admission_type", by_admission_type)
    return ds.query(
        ["admission_type"],
        measures={"readmission_rate": F.sum("readmission_rate")},
        filters=[lambda d: exclude_values(d, "admission_type", ADMISSION_TYPE_EXCLUDED)],
    )


def metric_dataset_counts(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """The ``count`` measure of every dataset: one row per gold table."""
    parts = [
        ds.query(measures=["count"]).select(F.lit(name).alias("dataset"), F.col("count").cast("bigint"))
        for name, ds in datasets(gold_tables).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Check SQL (DuckDB dialect) over the gold relations named after their
# tables; wrap with ``gold.over_gold`` to run it over the landed tables.

KPI_TOTAL_PATIENTS_SQL = "SELECT CAST(sum(total_patients) AS BIGINT) AS total_patients FROM readmissions_summary"
KPI_TOTAL_ENCOUNTERS_SQL = "SELECT CAST(sum(total_encounters) AS BIGINT) AS total_encounters FROM readmissions_summary"
KPI_AVG_STAY_SQL = "SELECT sum(avg_length_of_stay) AS avg_length_of_stay FROM readmissions_summary"
KPI_READMISSION_RATE_SQL = (
    "SELECT CAST(sum(readmission_rate_30d) AS DECIMAL(16,5)) AS readmission_rate_30d FROM readmissions_summary"
)
PANEL_DISTRIBUTION_SQL = "SELECT readmitted, percentage FROM readmission_distribution"
PANEL_AGE_SQL = "SELECT age_bucket, readmission_rate FROM readmission_by_age"
PANEL_DIAGNOSIS_SQL = (
    f"SELECT diag_1, readmission_rate FROM readmission_by_diagnosis WHERE total_cases >= {DIAGNOSIS_MIN_CASES}"
)
PANEL_DISCHARGE_SQL = (
    "SELECT discharge_disposition, readmission_rate FROM readmission_by_discharge "
    f"WHERE total_cases >= {DISCHARGE_MIN_CASES} "
    "AND (discharge_disposition IS NULL OR discharge_disposition <> 'NULL')"
)
PANEL_ADMISSION_TYPE_SQL = (
    "SELECT admission_type, sum(readmission_rate) AS readmission_rate FROM readmission_by_admission_type "
    "WHERE admission_type IS NULL OR admission_type NOT IN ('Trauma Center', 'Not Mapped', 'NULL', 'Not Available') "
    "GROUP BY admission_type"
)
