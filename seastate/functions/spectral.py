"""Per-record spectral arithmetic on array columns of one element per bin.

Every function maps array columns of one record to a value or an array of
the same record, so none of them shuffles.  Missing bins are NULL; the bulk
formulas count them as 0.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from seastate.functions.text import col, finite

MASKED_BINS = 3  # bins 0-2 hold low-frequency noise


@dataclass(frozen=True)
class Layout:
    """How a spectral record is written: number of bins, their width in Hz, and
    where each component stands in a bin's block of values, by block length.
    blocks names the block length of firmware compatibility numbers that do not
    use the usual one.  Raw values are in units of 1e-6 m^2 per bin.
    """

    nf: int
    df: float
    offsets: dict
    usual: int
    blocks: dict

    @property
    def freqs(self) -> list[float]:
        return [j * self.df for j in range(self.nf)]

    @property
    def raw_scale(self) -> float:
        return 1e6 * self.df

    def bins(self) -> Column:
        """The bin indexes 0 .. nf-1."""
        return F.sequence(F.lit(0), F.lit(self.nf - 1))

    def freq_axis(self) -> Column:
        return F.array(*[F.lit(f) for f in self.freqs])


BUOY = Layout(
    nf=128,
    df=0.009765625,
    offsets={
        12: {"sxx": 0, "syy": 1, "szz": 2, "cxy": 3, "cxz": 4, "cyz": 5, "qxy": 9, "qxz": 10, "qyz": 11},
        16: {
            "sxx": 0, "syy": 1, "szz": 2, "snn": 3, "cxy": 4, "cxz": 5, "cyz": 6, "czn": 7,
            "qxy": 12, "qxz": 13, "qyz": 14, "qzn": 15,
        },
    },
    usual=12,
    blocks={1: 16},
)


def let(value: Column, body) -> Column:
    """body(v) with v bound to value, evaluated once.

    An expression that refers to an input several times repeats the input's
    work whenever the optimizer inlines it (for instance into a pushed-down
    filter); binding the input as a lambda variable keeps it to one
    evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def zero_null(arr) -> Column:
    return F.transform(col(arr), lambda v: F.coalesce(v, F.lit(0.0)))


def at0(arr, j) -> Column:
    """Element j of an array, 0 where NULL or absent."""
    return F.coalesce(F.get(col(arr), j), F.lit(0.0))


def finite_once(x: Column) -> Column:
    """x when finite, else NULL, evaluating x once."""
    return let(x, finite)


def safe_div(a: Column, b: Column) -> Column:
    return finite_once(F.try_divide(a, b))


def trapezoid(szz, weight=None, freq=None) -> Column:
    """M(w) = sum over j = 3 .. nf-2 of (S[j] w[j] + S[j+1] w[j+1]) / 2 (f[j+1] - f[j]).

    weight is an array column or None for w = 1; freq an array column or
    None for the buoy's own axis.
    """
    inputs = F.struct(
        col(szz).alias("s"),
        (F.lit(None).cast("array<double>") if weight is None else col(weight)).alias("w"),
        (F.lit(None).cast("array<double>") if freq is None else col(freq)).alias("f"),
    )

    def body(v):
        s = v["s"]

        def term(j):
            if weight is None:
                return at0(s, j)
            return at0(s, j) * at0(v["w"], j)

        def step(j):
            if freq is None:
                return F.lit(BUOY.df)
            return F.get(v["f"], j + 1) - F.get(v["f"], j)

        idx = F.sequence(F.lit(MASKED_BINS), F.size(s) - 2)
        return F.aggregate(idx, F.lit(0.0), lambda acc, j: acc + (term(j) + term(j + 1)) / 2 * step(j))

    return let(inputs, body)


def freq_weight(freq=None) -> Column:
    return BUOY.freq_axis() if freq is None else col(freq)


def bin_mean(arr) -> Column:
    """Plain mean over all bins, NULL counted as 0."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"))
    return F.aggregate(
        col(arr),
        start,
        lambda acc, v: F.struct((acc["sum"] + F.coalesce(v, F.lit(0.0))).alias("sum"), (acc["n"] + 1).alias("n")),
        lambda acc: F.try_divide(acc["sum"], acc["n"].cast("double")),
    )


def peak_bin(szz) -> Column:
    """Lowest bin holding the largest energy (NULL bins count as 0)."""
    return let(zero_null(szz), lambda z: (F.array_position(z, F.array_max(z)) - 1).cast("int"))


def direction(a: Column, b: Column) -> Column:
    """Direction in (0, 360] from first-order moments: 270 - atan2(b, a) in degrees."""
    return let(270 - F.degrees(F.atan2(b, a)), lambda d: finite(F.when(d > 360, d - 360).otherwise(d)))


def spread(a: Column, b: Column) -> Column:
    """Directional spread in degrees: sqrt(2 - 2 sqrt(a^2 + b^2))."""
    return finite_once(F.degrees(F.sqrt(2 - 2 * F.hypot(a, b))))


def per_bin(fn, *arrays, bins: Column) -> Column:
    """Array over bins whose element j is fn(array1[j], array2[j], ...), non-finite as NULL."""
    inputs = F.struct(*[col(a).alias(f"c{i}") for i, a in enumerate(arrays)])
    return let(
        inputs,
        lambda v: F.transform(bins, lambda j: finite_once(fn(*[F.get(v[f"c{i}"], j) for i in range(len(arrays))]))),
    )


def directional(sxx, syy, szz, cxy, qxz, qyz, layout: Layout = BUOY) -> dict:
    """Per-bin Fourier coefficients a1, b1, a2, b2 of the directional spectrum."""

    def a1(x, y, z, q):
        return F.try_divide(q, F.sqrt(z * (x + y)))

    bins = layout.bins()
    return {
        "a1": per_bin(a1, sxx, syy, szz, qxz, bins=bins),
        "b1": per_bin(a1, sxx, syy, szz, qyz, bins=bins),
        "a2": per_bin(lambda x, y: F.try_divide(x - y, x + y), sxx, syy, bins=bins),
        "b2": per_bin(lambda x, y, c: F.try_divide(2 * c, x + y), sxx, syy, cxy, bins=bins),
    }


def coherences(sxx, syy, szz, cxz, cyz, qxz, qyz, a1, b1, layout: Layout = BUOY) -> dict:
    """Horizontal-to-vertical coherences gxz, gyz and their direction-weighted blend g."""

    def g_xz(c, q, s, z):
        return F.try_divide(c * c + q * q, s * z)

    gxz = per_bin(g_xz, cxz, qxz, sxx, szz, bins=layout.bins())
    gyz = per_bin(g_xz, cyz, qyz, syy, szz, bins=layout.bins())

    def blend(gx, gy, a, b):
        phi = F.lit(1.5 * math.pi) - F.atan2(b, a)
        return F.coalesce(finite_once(F.pow(F.sin(phi), 2) * gx + F.pow(F.cos(phi), 2) * gy), F.lit(0.0))

    inputs = F.struct(gxz.alias("gx"), gyz.alias("gy"), col(a1).alias("a"), col(b1).alias("b"))
    g = let(
        inputs,
        lambda v: F.transform(
            layout.bins(), lambda j: blend(F.get(v["gx"], j), F.get(v["gy"], j), F.get(v["a"], j), F.get(v["b"], j))
        ),
    )
    return {"gxz": gxz, "gyz": gyz, "g": g}


def weight_below(arr, g, cutoff) -> Column:
    """arr[j] * g[j] for bins below cutoff; other bins unchanged."""
    return let(
        F.struct(col(g).alias("g"), col(cutoff).alias("c")),
        lambda w: F.transform(col(arr), lambda v, j: F.when(j < w["c"], v * F.get(w["g"], j)).otherwise(v)),
    )
