"""The buoy's two-section recursive displacement filter, run exactly over
series of any length.

Each output depends on every earlier sample, so the filter is a linear
recurrence over a whole version-group series.  It is evaluated as a parallel
prefix scan of affine state maps:

1. The series is cut into bounded chunks (one file, at most CHUNK_LINES
   lines, so chunk boundaries are rare).  For each chunk, the state after it
   when entered with zero state, and its state-transition matrix.
2. Per series, the chunk summaries (a few dozen numbers each) are chained in
   order to get the exact state entering every chunk.
3. Each chunk is filtered, once, from its entering state.

Within a chunk, blocks of samples are filtered by matrix products; only the
state between blocks is carried on one by one.

No group ever holds more than one chunk of samples, steps 1 and 3 shuffle
the samples by the same chunk key, and the result equals the sequential
recurrence up to rounding at chunk boundaries.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need
# NumPy and pandas but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Second-order sections (b0, b1, b2, a1, a2) of the on-board filter, per
# weight type 0, 1 and 2; sections run in order, each computing
# y[n] = b0 x[n] + b1 x[n-1] + b2 x[n-2] - a1 y[n-1] - a2 y[n-2].
IIR_SECTIONS = {
    0: (
        (0.8972684452, -1.7945369122, 0.8972684291, -1.8514229621, 0.8578089736),
        (1.0, -1.9999999768, 1.0000000180, -1.9318795385, 0.9385430645),
    ),
    1: (
        (0.9430391609, -1.8860783217, 0.9430391609, 1.9999999964, 0.9999999964),
        (1.0, 2.0, 1.0, -1.8828311523, 0.8893254984),
    ),
    2: (
        (0.6012434213, -1.2024868427, 0.6012434213, 1.1375322034, 0.4141775928),
        (1.0, 2.0, 1.0, -1.8827396569, 0.8894088696),
    ),
}
# The sections as they are run.  In type 1, the denominator of the first section
# and the numerator of the second share the factor 1 + z^-1, a pole on the unit
# circle whose rounding errors would grow with the series.  Without it the
# output from zero state is the same.
RUN_SECTIONS = IIR_SECTIONS | {
    1: (
        (0.9430391609, -1.8860783217, 0.9430391609, 0.9999999964, 0.0),
        (1.0, 1.0, 0.0, -1.8828311523, 0.8893254984),
    ),
}
DIRECTIONS = ("forward", "backward", "filtfilt")
CHUNK_LINES = 1 << 20
BLOCK = 128  # samples worked out together
STATE = 6  # x[n-1], x[n-2], u[n-1], u[n-2], y[n-1], y[n-2]; u is section 1's output
OUTPUT = 4  # the state after a sample holds its output here


def _step(sections, s, x):
    """One sample through the cascade: returns (y, new state)."""
    (b0, b1, b2, a1, a2), (c0, c1, c2, d1, d2) = sections
    x1, x2, u1, u2, y1, y2 = s
    u = b0 * x + b1 * x1 + b2 * x2 - a1 * u1 - a2 * u2
    y = c0 * u + c1 * u1 + c2 * u2 - d1 * y1 - d2 * y2
    return y, np.array([x, x1, u, u1, y, y1])


def filter_sequential(x, iir_type: int) -> np.ndarray:
    """Plain sequential recurrence from zero state, sample by sample."""
    sections = RUN_SECTIONS[int(iir_type)]
    s = np.zeros(STATE)
    out = np.empty(len(x))
    for n, v in enumerate(np.asarray(x, dtype=float)):
        out[n], s = _step(sections, s, v)
    return out


def _transition(iir_type: int) -> np.ndarray:
    """State map of one sample with zero input (6 x 6)."""
    sections = RUN_SECTIONS[iir_type]
    A = np.empty((STATE, STATE))
    for i in range(STATE):
        A[:, i] = _step(sections, np.eye(STATE)[i], 0.0)[1]
    return A


class _Blocks:
    """The recurrence over a block of samples as matrix products.

    response: outputs of a block from its inputs, entering with zero state;
    carried: outputs from the entering state; reached: the state after a block
    from its inputs; step: the same from the entering state.
    """

    def __init__(self, iir_type: int, size: int = BLOCK):
        sections, A = RUN_SECTIONS[iir_type], _transition(iir_type)
        states = [_step(sections, np.zeros(STATE), 1.0)[1]]  # after an impulse
        free = [A]
        for _ in range(size - 1):
            states.append(A @ states[-1])
            free.append(A @ free[-1])
        impulse = np.array(states)
        late = np.subtract.outer(np.arange(size), np.arange(size))
        self.response = np.where(late >= 0, impulse[late, OUTPUT], 0.0)
        self.carried = np.array([f[OUTPUT] for f in free])
        self.reached = impulse[::-1].T.copy()
        self.step = free[-1]


def _entering(x: np.ndarray, s: np.ndarray, m: _Blocks) -> np.ndarray:
    """States (6 x k each) before every whole block of x and after the last."""
    states = [s]
    for new in m.reached @ x:
        states.append(m.step @ states[-1] + new)
    return np.array(states)


def _split(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """x (n x k) as whole blocks and the samples left."""
    whole = len(x) // BLOCK * BLOCK
    return x[:whole].reshape(-1, BLOCK, x.shape[1]), x[whole:]


def end_state(x: np.ndarray, s: np.ndarray, iir_type: int) -> np.ndarray:
    """State (6 x k) after the rows of x (n x k), from state s."""
    blocks, rest = _split(x)
    s = _entering(blocks, s, _Blocks(iir_type))[-1]
    return _entering(rest[None], s, _Blocks(iir_type, len(rest)))[-1] if len(rest) else s


def run_chunk(x: np.ndarray, s: np.ndarray, iir_type: int) -> np.ndarray:
    """Filters the rows of x (n x k) from state s (6 x k)."""
    blocks, rest = _split(x)
    m = _Blocks(iir_type)
    states = _entering(blocks, s, m)
    y = (m.response @ blocks + m.carried @ states[:-1]).reshape(-1, x.shape[1])
    if not len(rest):
        return y
    n = len(rest)  # the first rows of a block's matrices serve a shorter one
    return np.concatenate([y, m.response[:n, :n] @ rest + m.carried[:n] @ states[-1]])


VALUE_COLUMNS = ["x_m", "y_m", "z_m"]


def _ordered(pdf: pd.DataFrame, reverse: bool) -> pd.DataFrame:
    return pdf.sort_values("line_no", ascending=not reverse, kind="stable")


def _summarise(reverse: bool):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf, reverse)
        x = pdf[VALUE_COLUMNS].to_numpy(dtype=float)
        iir = int(pdf["iir_type"].iloc[0])
        s = end_state(x, np.zeros((STATE, x.shape[1])), iir)
        P = np.linalg.matrix_power(_transition(iir), len(x))
        row = pdf.iloc[0]
        return pd.DataFrame(
            {
                "device_id": [row["device_id"]],
                "version_group": [row["version_group"]],
                "iir_type": [iir],
                "file_name": [row["file_name"]],
                "chunk": [row["chunk"]],
                "end": [s.ravel().tolist()],
                "trans": [P.ravel().tolist()],
            }
        )

    return fn


def _chain(reverse: bool):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["file_name", "chunk"], ascending=not reverse, kind="stable")
        k = len(VALUE_COLUMNS)
        s = np.zeros((STATE, k))
        entering = []
        for end, trans in zip(pdf["end"], pdf["trans"]):
            entering.append(s.ravel().tolist())
            s = np.asarray(trans).reshape(STATE, STATE) @ s + np.asarray(end).reshape(STATE, k)
        return pd.DataFrame(
            {
                "device_id": pdf["device_id"].to_numpy(),
                "version_group": pdf["version_group"].to_numpy(),
                "file_name": pdf["file_name"].to_numpy(),
                "chunk": pdf["chunk"].to_numpy(),
                "start": entering,
            }
        )

    return fn


def _apply(reverse: bool, columns):
    def fn(rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows[columns]
        rows = _ordered(rows, reverse)
        x = rows[VALUE_COLUMNS].to_numpy(dtype=float)
        s = np.asarray(start["start"].iloc[0]).reshape(STATE, x.shape[1])
        y = run_chunk(x, s, int(rows["iir_type"].iloc[0]))
        out = rows.copy()
        out[VALUE_COLUMNS] = y
        return out[columns]

    return fn


SUMMARY_SCHEMA = (
    "device_id bigint, version_group int, iir_type int, file_name string, chunk int, "
    "end array<double>, trans array<double>"
)
START_SCHEMA = "device_id bigint, version_group int, file_name string, chunk int, start array<double>"
CHUNK_KEY = ["device_id", "version_group", "file_name", "chunk"]


def _one_pass(series: DataFrame, reverse: bool, chunk_lines: int) -> DataFrame:
    columns = series.columns
    chunked = series.withColumn("chunk", F.floor(F.col("line_no") / chunk_lines).cast("int"))
    grouped = chunked.groupBy(*CHUNK_KEY)
    summaries = grouped.applyInPandas(_summarise(reverse), SUMMARY_SCHEMA)
    starts = summaries.groupBy("device_id", "version_group").applyInPandas(_chain(reverse), START_SCHEMA)
    out_schema = chunked.select(*columns).schema
    return grouped.cogroup(starts.groupBy(*CHUNK_KEY)).applyInPandas(
        _apply(reverse, columns), out_schema
    )


def iir_filter(series: DataFrame, direction: str = "backward", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Filters x_m, y_m and z_m of each (device_id, version_group) series.

    series has device_id, version_group, iir_type, file_name, line_no and the
    three value columns, in order file_name then line_no.  forward runs the
    sections from zero state; backward reverses, filters and reverses back;
    filtfilt is forward then backward, without edge padding.  chunk_lines
    bounds the lines of one file that go into one chunk.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    if direction in ("forward", "filtfilt"):
        series = _one_pass(series, reverse=False, chunk_lines=chunk_lines)
    if direction in ("backward", "filtfilt"):
        series = _one_pass(series, reverse=True, chunk_lines=chunk_lines)
    return series
