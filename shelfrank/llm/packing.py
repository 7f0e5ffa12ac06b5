"""Pack runs of fixed-width values as binary, which Spark stores and shuffles several times faster than arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack_runs(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    offsets = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def unpack_values(packed: pa.Array, dtype: type | np.dtype = np.int64) -> np.ndarray:
    """Unpack a binary array into one flat array of values."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(packed)], packed), pa.scalar(b"", packed.type)
    )
    return np.frombuffer(concatenated[0].as_buffer(), dtype)
