"""Digit-image jobs: validation and scaling, pixel matrices, a linear softmax
classifier with save/load and scoring, and a comparison of network settings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import matrix
from kestrel.operators import network as nn
from kestrel.operators.models import fit_softmax, load_settings, save_with_metadata, softmax_scores
from kestrel.operators.ordering import ordered_index
from kestrel.session import work_dir
from kestrel.sources.tables import read_table

PIXELS = 784


def problem(pixels: Column) -> Column:
    """Why an image is invalid, or null when it is valid."""
    return (F.when(pixels.isNull(), F.lit("no_pixels"))
            .when(F.size(pixels) != PIXELS, F.lit("wrong_length"))
            .when(~F.forall(pixels, lambda p: p.isNotNull()), F.lit("null_pixel"))
            .when(~F.forall(pixels, lambda p: (p >= 0) & (p <= 255)), F.lit("out_of_range")))


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def invalid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images that fail validation, with the reason."""
    return images(spark, data_dir).select("image_id", problem(F.col("pixels")).alias("reason")) \
        .where(F.col("reason").isNotNull())


def scaled(df: DataFrame) -> DataFrame:
    """Valid images with ``features``: pixels / 255 as 32-bit floats, in pixel order."""
    valid = df.where(problem(F.col("pixels")).isNull())
    feats = F.transform("pixels", lambda p: (p.cast("double") / F.lit(255.0)).cast("float"))
    return valid.select("image_id", "subset", "label", feats.alias("features"))


def digit_flatten_scale(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Valid images scaled to [0, 1]; invalid ones are written to a report with their reason."""
    report = report or work_dir(spark, "digit_invalid")
    invalid_images(spark, data_dir).write.mode("errorifexists").parquet(report)
    return scaled(images(spark, data_dir))


def _train_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = images(spark, data_dir).where((F.col("subset") == "train") & problem(F.col("pixels")).isNull())
    return ordered_index(train.select("image_id", "pixels"), ["image_id"], index_col="i")


def pixel_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse cells of the training pixel matrix: row = rank by image_id, column = pixel, v = pixel / 255."""
    rows = _train_matrix_rows(spark, data_dir).withColumn(
        "values", F.transform("pixels", lambda p: p.cast("double") / F.lit(255.0)))
    return matrix.cells_from_arrays(rows, "i", "values", keep=["image_id"]).select(
        F.col("i").cast("long"), "j", "image_id", "v")


def pixel_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``X'X`` of the training pixel matrix (784 x 784), computed from row blocks."""
    train = images(spark, data_dir).where((F.col("subset") == "train") & problem(F.col("pixels")).isNull())
    return matrix.gram(train, "pixels", PIXELS, scale=1.0 / 255.0)


def digit_weighted_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A template image per digit in which images like the digit's mean weigh more: ``U' (W o (U S))``.

    U holds the training images in rows, S the mean image of each digit in
    columns, and W marks each image's own digit.  The mask leaves one product
    for each image, with its own digit's mean, so that is computed in the
    image's row; only sums per digit are shuffled.  The ten mean images go to every task.
    ``total`` is the sum of all cells.
    """
    train = (images(spark, data_dir)
             .where((F.col("subset") == "train") & problem(F.col("pixels")).isNull() & F.col("label").between(0, 9))
             .select(F.col("label").alias("digit"), F.transform("pixels", lambda p: p / F.lit(255.0)).alias("u")))
    means = train.groupBy("digit").agg(vector_to_array(Summarizer.mean(array_to_vector("u"))).alias("mean"))
    likeness = F.aggregate(F.zip_with("u", "mean", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    weighed = train.join(F.broadcast(means), "digit").select("digit", "u", likeness.alias("weight"))
    templates = weighed.groupBy("digit").agg(
        F.sum("weight").alias("weights"), vector_to_array(Summarizer.mean(array_to_vector("u"), F.col("weight"))).alias("template"))
    # One row for each digit: 7,840 cells at most.
    cells = templates.select("digit", "weights", F.posexplode("template").alias("j", "template")).where("template > 0")
    summed = cells.select("digit", "j", (F.col("template") * F.col("weights")).alias("weighted_sum"), "template")
    return summed.withColumn("total", F.sum("weighted_sum").over(Window.partitionBy()))


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())


def train_softmax(spark: SparkSession, data_dir: str):
    feats = scaled(images(spark, data_dir)).checkpoint(eager=True)
    model = fit_softmax(_labelled(feats).where(F.col("subset") == "train"), "features", "label")
    return model, feats


def digit_softmax_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear softmax classifier trained on 'train'; probabilities and class for labelled 'test' images."""
    model, feats = train_softmax(spark, data_dir)
    test = _labelled(feats).where(F.col("subset") == "test")
    return softmax_scores(model, test, "features").select("image_id", "label", "prediction", "probabilities")


def save_softmax(spark: SparkSession, data_dir: str, path: str | None = None):
    """Train, measure test accuracy, and save the model with settings and score; returns the folder."""
    model, feats = train_softmax(spark, data_dir)
    test = _labelled(feats).where(F.col("subset") == "test")
    scored = softmax_scores(model, test, "features")
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    path = path or work_dir(spark, "digit_model")
    save_with_metadata(model, path, {"model": "multinomial logistic regression", "inputs": PIXELS,
                                     "classes": 10, "test_accuracy": acc})
    return path, model, feats


def load_softmax(path: str):
    return LogisticRegressionModel.load(f"{path}/model"), load_settings(path)


def digit_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the trained model and of the same model loaded from its saved folder."""
    path, model, feats = save_softmax(spark, data_dir)
    loaded, _ = load_softmax(path)
    test = _labelled(feats).where(F.col("subset") == "test")
    before = softmax_scores(model, test, "features").select("image_id", F.col("prediction").alias("prediction_saved"))
    after = softmax_scores(loaded, test, "features").select("image_id", F.col("prediction").alias("prediction_loaded"))
    return before.join(after, "image_id").withColumn(
        "same", F.col("prediction_saved") == F.col("prediction_loaded"))


def digit_batch_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probabilities and predicted digit for every valid image of both subsets, with a saved model."""
    if model_path is None:
        model_path, _, _ = save_softmax(spark, data_dir)
    model, _ = load_softmax(model_path)
    feats = scaled(images(spark, data_dir))
    return softmax_scores(model, feats, "features").select("image_id", "prediction", "probabilities")


ACTIVATIONS = ("sigmoid", "tanh", "relu")
OPTIMIZERS = ("rmsprop", "adagrad", "adadelta")


def digit_grid_search(spark: SparkSession, data_dir: str, epochs: int = 1) -> DataFrame:
    """Test accuracy of 784-512-10 networks for three hidden activations by three optimizers.

    Features are prepared once and reused by all nine fits.
    """
    feats = _labelled(scaled(images(spark, data_dir)))
    train = nn.prepare(feats.where(F.col("subset") == "train"), "label", sparse=False)
    test = nn.prepare_evaluation(feats.where(F.col("subset") == "test"), "label", sparse=False)

    def fit(setting):
        act, opt = setting
        spec = nn.NetworkSpec(inputs=PIXELS, hidden=[512], outputs=10, activation=act, output="softmax",
                              optimizer=opt, epochs=epochs, batch_size=128)
        params, _ = nn.train(spark, train, spec)
        _, acc = nn.evaluate(spark, test, spec, params, sparse=False)
        return act, opt, float(acc) if acc is not None else None

    # The nine fits are independent Spark jobs; running them side by side keeps the cluster busy.
    settings = [(a, o) for a in ACTIVATIONS for o in OPTIMIZERS]
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(fit, settings))
    schema = T.StructType([T.StructField("activation", T.StringType()), T.StructField("optimizer", T.StringType()),
                           T.StructField("accuracy", T.DoubleType())])
    ranked = sorted(rows, key=lambda r: (-(r[2] if r[2] is not None else -1.0), r[0], r[1]))
    out = [(a, o, acc, k + 1) for k, (a, o, acc) in enumerate(ranked)]
    return spark.createDataFrame(out, T.StructType([*schema.fields, T.StructField("rank", T.IntegerType())]))


def digit_confusion_matrix(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per true and predicted digit over labelled test images, the count, from the saved linear model.

    Shows which digits the model confuses; the diagonal holds the correct
    predictions.
    """
    if model_path is None:
        model_path, _, _ = save_softmax(spark, data_dir)
    model, _ = load_softmax(model_path)
    test = _labelled(scaled(images(spark, data_dir))).where(F.col("subset") == "test")
    return (softmax_scores(model, test, "features").groupBy("label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))
