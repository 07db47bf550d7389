"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For each of several samples, every word draws two gamma
and one uniform variate from its hash, which fix a position for its weight; the word with the smallest value wins.
Two texts have the same winner with a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 24
#: Bits of a winner that a fingerprint keeps, as hexadecimal digits.
DIGITS = 5


def uniform(code: Column, part: int) -> Column:
    """One of three numbers between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(code, 21 * part).bitwiseAND(F.lit(0x1FFFFF)) + 0.5) / (1 << 21)


def winner(term: Column, log_weight: Column, sample: int) -> Column:
    """A number whose minimum over the words of a text is the text's sample.

    Its upper bits order the words; its lower bits name the word and the position of its weight.
    """
    one, two = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    rate = -F.log(uniform(one, 0) * uniform(one, 1))
    scale = -F.log(uniform(two, 0) * uniform(two, 1))
    shift = uniform(one, 2)
    position = F.floor(log_weight / rate + shift)
    value = F.log(scale) - rate * (position - shift + 1)
    name = F.xxhash64(one, position).bitwiseAND(F.lit((1 << 4 * DIGITS) - 1))
    order = F.greatest((value + 128) * (1 << 34), F.lit(0.0)).cast("long")
    return F.shiftleft(order, 4 * DIGITS).bitwiseOR(name)


def fingerprints(texts: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``key`` and one fingerprint for each text column: ``columns`` maps text columns to names of fingerprints.

    A fingerprint is a string of hexadecimal digits, five for each sample.  Equal texts have equal ones; a text
    without words, or a null one, has an empty one.  Rows that repeat a key count as one text.  If ``texts`` are
    already partitioned by the key, nothing but the fingerprints is moved.
    """
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("text")) for i, c in enumerate(columns)])
    sides = texts.select(key, F.explode(sides).alias("s")).select(key, "s.side", F.explode_outer(F.split("s.text", r"[ \t-\r]+")).alias("word"))
    terms = sides.select(key, "side", F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
    weights = terms.groupBy(key, "side", "term").agg(F.count("*").alias("weight"))
    weights = weights.select(key, "side", "term", F.log("weight").alias("log_weight"))
    known = F.col("term").isNotNull()
    samples = weights.groupBy(key, "side").agg(
        *[F.min(F.when(known, winner(F.col("term"), F.col("log_weight"), i))).alias(f"s{i}") for i in range(SAMPLES)]
    )
    digits = [F.lpad(F.lower(F.hex(F.col(f"s{i}").bitwiseAND(F.lit((1 << 4 * DIGITS) - 1)))), DIGITS, "0") for i in range(SAMPLES)]
    made = samples.select(key, "side", F.concat_ws("", *digits).alias("print"))
    return made.groupBy(key).agg(*[F.max(F.when(F.col("side") == i, F.col("print"))).alias(name) for i, name in enumerate(columns.values())])


def likeness(one: Column, other: Column) -> Column:
    """The share of samples on which two fingerprints agree, an estimate of the generalised Jaccard similarity.

    Two texts without words are alike; a text without words is unlike any other.
    """
    at = F.array(*[F.lit(1 + DIGITS * i) for i in range(SAMPLES)])
    same = F.size(F.filter(at, lambda i: F.substr(one, i, F.lit(DIGITS)) == F.substr(other, i, F.lit(DIGITS)))) / SAMPLES
    return F.when((one == "") != (other == ""), 0.0).when(one == other, 1.0).otherwise(same)
