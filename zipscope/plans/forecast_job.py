"""The forecast job: yearly panel, labels, enrichment, imputation, tuning and the price timeline.

``ForecastInputs`` builds the panel stages lazily on top of ``ProfileInputs``
(which supplies the typed sales and the amenity counts). A tuned forest is
kept per session, input folder and settings, so every table drawn from one
search (metrics, importances, best settings, forecast) reuses one fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.operators import features, forecast, housing
from zipscope.operators.features import FEATURE_COLUMNS, IMPUTED_COLUMNS, PANEL_COLUMNS
from zipscope.plans.profile_job import SUBWAY_STATIONS_BY_ZIP_SQL, ProfileInputs
from zipscope.operators.amenities import FOOD_STORES_BY_ZIP_SQL
from zipscope.session import reliable_checkpoint, table_dir
from zipscope.sources.sinks import write_and_read
from zipscope.sources.tables import input_fingerprint

SCORE_YEAR = 2019
TEST_YEAR = 2018
FORECAST_YEAR = 2020

FORECAST_TABLES = ("property_sales", "gdp_yearly", "income_yearly", "food_stores", "subway_stations", "zip_areas")

_TUNED: dict[tuple, forecast.FittedForest] = {}


class ForecastInputs(ProfileInputs):
    """Profile inputs plus the forecast panel stages."""

    @cached_property
    def panel(self) -> DataFrame:
        needed = ["zip_code", "sale_year", "sale_price", "land_square_feet", *housing.PANEL_MEASURES[1:]]
        return housing.yearly_sales_panel(self.sales(*needed))

    @cached_property
    def labelled(self) -> DataFrame:
        return housing.next_year_label(self.panel)

    @cached_property
    def feature_panel(self) -> DataFrame:
        # One row per ZIP and year: small, and read by imputation, splits, training and scoring.
        return reliable_checkpoint(
            features.feature_panel(
                self.labelled, self.raw("gdp_yearly"), self.raw("income_yearly"), self.food_counts, self.subway_counts
            )
        )

    @cached_property
    def imputed(self) -> DataFrame:
        return features.fill_with_mean(self.feature_panel, IMPUTED_COLUMNS)

    @cached_property
    def tagged(self) -> DataFrame:
        return features.tag_labelled_scoring(self.imputed, SCORE_YEAR)

    def train_test(self, train_on: str = "earlier") -> DataFrame:
        return features.tag_train_test(self.tagged, TEST_YEAR, train_on)

    def fingerprint(self) -> str:
        """Changes with the input files, so a changed input refits the forest."""
        return input_fingerprint(self.spark, self.input_dir, *FORECAST_TABLES)

    def tuned(self, train_on: str = "earlier", seed: int = forecast.DEFAULT_SEED) -> forecast.FittedForest:
        key = (id(self.spark.sparkContext._jsc), self.input_dir, self.fingerprint(), train_on, seed)
        if key not in _TUNED:
            train = self.train_test(train_on).where(F.col("split") == "train")
            _TUNED[key] = forecast.tune_forest(train, seed=seed)
        return _TUNED[key]

    def test_metrics(self, train_on: str = "earlier") -> DataFrame:
        test = self.train_test(train_on).where(F.col("split") == "test")
        return forecast.regression_metrics(self.tuned(train_on).transform(test))

    @cached_property
    def forecast(self) -> DataFrame:
        scoring = self.tagged.where(F.col("split") == "scoring")
        return forecast.forecast_prices(self.tuned(), scoring)


def yearly_sales_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per ZIP and year, truncated means of sales above 1000."""
    return ForecastInputs(spark, input_dir).panel


def next_year_price_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Panel rows with the same ZIP's price per square foot of the following year."""
    return ForecastInputs(spark, input_dir).labelled


def price_history_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Observed year-over-year growth of price per square foot per ZIP."""
    return housing.price_history_growth(ForecastInputs(spark, input_dir).labelled)


def forecast_feature_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labelled panel enriched with GDP growth, yearly income measures and amenity counts."""
    return ForecastInputs(spark, input_dir).feature_panel


def feature_null_fractions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of missing values in each of the 20 panel columns."""
    from zipscope.operators.quality import column_null_fractions

    return column_null_fractions(ForecastInputs(spark, input_dir).feature_panel)


def feature_column_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole-panel means of the eleven imputed columns."""
    return features.column_means(ForecastInputs(spark, input_dir).feature_panel, IMPUTED_COLUMNS)


def impute_feature_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """The panel with gaps in eleven columns filled by their whole-panel means."""
    return ForecastInputs(spark, input_dir).imputed


def labelled_scoring_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Imputed rows tagged as labelled history or scoring rows of the latest year."""
    return ForecastInputs(spark, input_dir).tagged.select("zip_code", "sale_year", "split")


def temporal_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labelled rows tagged as earlier training years or the test year."""
    return ForecastInputs(spark, input_dir).train_test().select("zip_code", "sale_year", "split")


def assembled_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Model feature list (18 doubles, NULLs kept) and label per labelled or scoring row."""
    return ForecastInputs(spark, input_dir).tagged.select(
        "zip_code",
        "sale_year",
        features.feature_array().alias("features"),
        F.when(F.col("split") != "scoring", F.col("label")).alias("label"),
    )


def fit_price_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one forest with library defaults on the training rows; report its fit on them."""
    src = ForecastInputs(spark, input_dir)
    train = src.train_test().where(F.col("split") == "train")
    fitted = forecast.fit_forest(train)
    fit = forecast.regression_metrics(fitted.transform(train))
    return fit.select(
        F.lit(fitted.num_trees).alias("num_trees"),
        F.lit(fitted.max_depth).alias("max_depth"),
        F.col("n_test").alias("train_rows"),
        F.col("rmse").alias("train_rmse"),
        F.col("r2").alias("train_r2"),
    )


def tune_price_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean fold RMSE of every searched setting, flagging the one refit on all training rows."""
    tuned = ForecastInputs(spark, input_dir).tuned()
    rows = [
        (t, d, m, t == tuned.num_trees and d == tuned.max_depth) for t, d, m in tuned.cv_metrics or []
    ]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, avg_rmse double, is_best boolean")


def forecast_regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """RMSE and R-squared of the tuned forest on the test year."""
    return ForecastInputs(spark, input_dir).test_metrics()


def latest_year_split_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Metrics when the forest is tuned on the latest labelled year and tested on the earlier years."""
    return ForecastInputs(spark, input_dir).test_metrics(train_on="latest")


def forecast_backtest_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """How well each past year would have been forecast from the years before it.

    ``naive_rmse`` is the error of taking prices as unchanged; a forest above it is no help.
    """
    labelled = features.tag_labelled_scoring(ForecastInputs(spark, input_dir).feature_panel, SCORE_YEAR).where(F.col("split") == "labelled")
    scores = [(s.test_year, s.n_train, s.n_test, s.rmse) for s in forecast.backtest_by_year(labelled)]
    change = F.col("label") - F.col("price_square_feet")
    naive = labelled.groupBy(F.col("sale_year").alias("test_year")).agg(F.sqrt(F.avg(change * change)).alias("naive_rmse"))
    return spark.createDataFrame(scores, "test_year int, n_train bigint, n_test bigint, rmse double").join(naive, "test_year")


def forest_feature_importances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Importances of the best tuned forest, one row per feature in vector order."""
    tuned = ForecastInputs(spark, input_dir).tuned()
    return spark.createDataFrame(tuned.importances(), "feature string, importance double")


def best_forest_hyperparameters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Winning tree count and depth with their mean fold RMSE."""
    tuned = ForecastInputs(spark, input_dir).tuned()
    best = [(t, d, m) for t, d, m in tuned.cv_metrics or [] if t == tuned.num_trees and d == tuned.max_depth]
    return spark.createDataFrame(best[:1], "num_trees int, max_depth int, avg_rmse double")


def forecast_next_year_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted next-year price per square foot and growth rate per scoring ZIP."""
    return ForecastInputs(spark, input_dir).forecast


def run_forecast_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Whole forecast job: tune and refit the forest (fixed seed), report, forecast, publish.

    Publishes the price timeline (history plus the next-year forecast) and a
    report of the test-year RMSE and R-squared, the winning settings and the
    feature importances; returns them as stored.
    """
    src = ForecastInputs(spark, input_dir)

    def path(name: str) -> str:
        return f"{output_dir.rstrip('/')}/{name}" if output_dir else table_dir(spark, name, input_dir)

    tuned = src.tuned()
    metrics = src.test_metrics().select(
        F.lit(tuned.num_trees).alias("num_trees"), F.lit(tuned.max_depth).alias("max_depth"), "n_test", "rmse", "r2"
    )
    outputs = {
        "metrics": (metrics, "forecast_metrics"),
        "importances": (
            spark.createDataFrame(tuned.importances(), "feature string, importance double"),
            "forecast_importances",
        ),
        "timeline": (forecast.price_timeline(src.panel, src.forecast, FORECAST_YEAR), "price_timeline"),
    }
    # All three depend only on the fitted model; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        pending = {key: pool.submit(write_and_read, spark, df, path(name)) for key, (df, name) in outputs.items()}
        return {key: job.result() for key, job in pending.items()}


def price_forecast_timeline(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole forecast job; returns the stored price timeline table."""
    return run_forecast_job(spark, input_dir, output_dir)["timeline"]


# What the panel tables hold, as DuckDB statements over the raw tables.

_INT_COLUMNS = {
    "price_square_feet", "building_age", "commercial_units", "total_units", "gross_square_feet",
    "misdemeanor", "non_major_felony", "major_felony", "violation",
}
_BIGINT_COLUMNS = {"food_store_num", "sub_station_num"}

FORECAST_FEATURE_PANEL_SQL = f"""
WITH l AS ({housing.NEXT_YEAR_PRICE_LABEL_SQL}),
inc AS (SELECT DISTINCT ON (zip_code, year) * FROM income_yearly),
food AS ({FOOD_STORES_BY_ZIP_SQL}),
sub AS ({SUBWAY_STATIONS_BY_ZIP_SQL})
SELECT l.sale_year, l.zip_code, l.price_square_feet, l.building_age, l.commercial_units, l.total_units,
       l.gross_square_feet, l.misdemeanor, l.non_major_felony, l.major_felony, l.violation, g.gdp_growth_rate,
       inc.median_age, inc.median_income, inc.family_percent, inc.vacant_housing_percent,
       inc.percent_income_spent_on_rent, food.food_store_num, sub.sub_station_num,
       CAST(l.next_year_price AS DOUBLE) AS label
FROM l
LEFT JOIN gdp_yearly g ON g.gdp_year = l.sale_year
LEFT JOIN inc ON inc.zip_code = l.zip_code AND inc.year = l.sale_year
LEFT JOIN food ON food.zip_code = l.zip_code
LEFT JOIN sub ON sub.zip_code = l.zip_code
"""

FEATURE_NULL_FRACTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 1.0e0 - count({c}) / nullif(CAST(count(*) AS DOUBLE), 0) AS missing_fraction "
    f"FROM ({FORECAST_FEATURE_PANEL_SQL}) p"
    for c in PANEL_COLUMNS
)

FEATURE_COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean FROM ({FORECAST_FEATURE_PANEL_SQL}) p" for c in IMPUTED_COLUMNS
)


def _filled_sql(c: str) -> str:
    if c not in IMPUTED_COLUMNS:
        return c
    mean = f"(SELECT avg({c}) FROM p)"
    if c in _INT_COLUMNS:
        return f"coalesce({c}, CAST(trunc({mean}) AS INTEGER)) AS {c}"
    if c in _BIGINT_COLUMNS:
        return f"coalesce({c}, CAST(trunc({mean}) AS BIGINT)) AS {c}"
    return f"coalesce({c}, {mean}) AS {c}"


IMPUTE_FEATURE_MEANS_SQL = f"""
WITH p AS ({FORECAST_FEATURE_PANEL_SQL})
SELECT {', '.join(_filled_sql(c) for c in PANEL_COLUMNS)} FROM p
"""

_TAGGED_SQL = f"""
SELECT *, CASE WHEN sale_year = {SCORE_YEAR} THEN 'scoring'
               WHEN sale_year < {SCORE_YEAR} AND label IS NOT NULL THEN 'labelled' END AS split
FROM ({IMPUTE_FEATURE_MEANS_SQL}) i
WHERE price_square_feet IS NOT NULL
  AND (sale_year = {SCORE_YEAR} OR (sale_year < {SCORE_YEAR} AND label IS NOT NULL))
"""

LABELLED_SCORING_SPLIT_SQL = f"SELECT zip_code, sale_year, split FROM ({_TAGGED_SQL}) t"

TEMPORAL_TRAIN_TEST_SPLIT_SQL = f"""
SELECT zip_code, sale_year, CASE WHEN sale_year = {TEST_YEAR} THEN 'test' ELSE 'train' END AS split
FROM ({_TAGGED_SQL}) t WHERE split = 'labelled' AND sale_year <= {TEST_YEAR}
"""

ASSEMBLED_FEATURES_SQL = f"""
SELECT zip_code, sale_year,
       [{', '.join(f'TRY_CAST({c} AS DOUBLE)' for c in FEATURE_COLUMNS)}] AS features,
       CASE WHEN split <> 'scoring' THEN label END AS label
FROM ({_TAGGED_SQL}) t
"""
