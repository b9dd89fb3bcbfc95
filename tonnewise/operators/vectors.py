"""Convert Arrow vector columns to NumPy matrices."""

import numpy as np
import pyarrow as pa

from tonnewise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
