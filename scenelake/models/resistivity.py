"""Subsoil resistivity prediction from surface spectra."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import band_columns, ndvi
from scenelake.scaling import checkpointed

HOLDOUT_INTERVAL = 5


def predict_held_out(spectra: DataFrame) -> DataFrame:
    """Fit log resistivity on 80% of the soundings and return the holdout set with ``predicted``.

    The model is a ridge regression on the reflectances and NDVI. Invalid
    readings and soundings without a spectrum are excluded.
    """
    bounded_ndvi = F.expr(f"least(greatest(nvl({ndvi('b04', 'b08')}, 0D), -1D), 1D)")
    samples = checkpointed(
        spectra.where("product_name IS NOT NULL")
        .where("resistivity_ohm_m > 0 AND resistivity_ohm_m < double('Infinity')")
        .select(
            "sounding_id",
            F.log10("resistivity_ohm_m").alias("log_resistivity"),
            array_to_vector(F.array(*band_columns(), bounded_ndvi)).alias("features"),
            (F.col("sounding_id") % HOLDOUT_INTERVAL == 0).alias("held_out"),
        )
    )
    training = samples.where("NOT held_out")
    held_out = samples.where("held_out")
    min_label, max_label = training.selectExpr(
        "min(log_resistivity)", "max(log_resistivity)"
    ).first()
    if min_label == max_label:
        predictions = held_out.withColumn("predicted", F.lit(min_label or 0.0))
    else:
        regression = LinearRegression(
            labelCol="log_resistivity",
            predictionCol="predicted",
            solver="normal",
            regParam=1e-4,
        )
        predictions = regression.fit(training).transform(held_out)
    return predictions.select("sounding_id", "log_resistivity", "predicted")
