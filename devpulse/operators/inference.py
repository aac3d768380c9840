"""Batch inference of an already trained sequence model over (steps × features) windows.

A network trained elsewhere (for example exported to ONNX) plugs in through
``predict_batch_udf``: the model is loaded once per Python worker, and rows
reach it in Arrow batches as a (batch, steps, features) float array.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..session import ship_package


def onnx_loader(path: str, input_name: str | None = None) -> Callable[[], Callable]:
    """A loader for an ONNX sequence model taking float32 (batch, steps, features) input."""
    def load():
        import onnxruntime
        session = onnxruntime.InferenceSession(path, providers=["CPUExecutionProvider"])
        name = input_name or session.get_inputs()[0].name

        def predict(x: np.ndarray) -> np.ndarray:
            out = session.run(None, {name: x.astype(np.float32)})[0]
            return np.asarray(out, dtype=float).reshape(len(x), -1)[:, 0]
        return predict
    return load


def score_sequences(windows: DataFrame, load_model: Callable[[], Callable], steps: int = 5, features: int = 9,
                    window_col: str = "window", out_col: str = "prediction", batch_size: int = 1024) -> DataFrame:
    """Append the model's prediction for every window (an array of ``steps`` feature arrays)."""
    ship_package(windows.sparkSession)

    def make_predict_fn():
        model = load_model()

        def predict(x: np.ndarray) -> np.ndarray:
            return np.asarray(model(x.reshape(-1, steps, features)), dtype=float)
        return predict

    udf = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[steps * features]])
    flat: Column = F.flatten(F.col(window_col))
    return windows.withColumn(out_col, udf(flat))
