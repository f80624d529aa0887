"""Export a model as a pipeline of built-in Spark ML stages that any Spark application can load.

The pipeline reads the raw features by name, imputes and scales them, and applies the ensemble. It
adds one column, which exactly matches the output of :meth:`Model.predict` before calibration.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from tarnwatch.functions.values import clip
from tarnwatch.models.ensembles import CLASSIFIER, REGRESSOR, Model, input_expressions

OUTPUT_COLUMNS = {CLASSIFIER: "safe_probability", REGRESSOR: "predicted_wqi"}


def to_pipeline(model: Model) -> PipelineModel:
    """Build a pipeline that adds only the model's column from :data:`OUTPUT_COLUMNS`."""
    input_exprs = input_expressions(model.preparation)
    input_cols = [f"_input_{i}" for i in range(len(input_exprs))]
    input_sql = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(input_exprs, input_cols)
    )
    temp_cols = [*input_cols, "_features", "_prediction"]
    if model.kind == CLASSIFIER:
        # Spark SQL cannot index a vector, so parse its string form, which keeps full precision.
        prediction = "from_json(string(_probability), 'array<double>')[1]"
        temp_cols += ["_probability", "_votes"]
    else:
        prediction = clip("_prediction", *model.bounds)
    output_sql = f"* EXCEPT ({', '.join(temp_cols)}), {prediction} AS {OUTPUT_COLUMNS[model.kind]}"
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {input_sql} FROM __THIS__"),
            VectorAssembler(inputCols=input_cols, outputCol="_features"),
            model.ensemble,
            SQLTransformer(statement=f"SELECT {output_sql} FROM __THIS__"),
        ]
    )


def save_pipeline(model: Model, path: str) -> str:
    """Save the model's pipeline and return the ensemble stage's location relative to ``path``."""
    pipeline = to_pipeline(model)
    pipeline.save(path)
    return f"stages/{pipeline.stages.index(model.ensemble)}_{model.ensemble.uid}"
