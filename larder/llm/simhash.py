"""64-bit SimHash fingerprints of word windows (Charikar 2002) and their Hamming index, as DataFrame expressions.

Each fingerprint bit is the majority vote of that bit across the window's word hashes. All 64 bits are counted in
parallel by a carry-save adder built from bitwise operations on longs, so it all compiles to straight-line code.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = (13, 13, 13, 13, 12)

# Keeps the generated code for each step well below 8,000 bytes, above which the JVM will not JIT-compile a method.
_WORDS_PER_STEP = 16
_SHORT_WORD_BYTES = 4


def word_features(words_col: str) -> Column:
    """Hash each word, combining a short word with the word that follows it.

    Short words are the most frequent in any language. Hashed alone, they would make all fingerprints similar.
    """

    def hash_word(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word,
            F.when(
                F.octet_length(word) <= _SHORT_WORD_BYTES, F.get(words_col, index + 1)
            ),
        )

    return F.transform(words_col, hash_word)


def with_fingerprints(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per window and size, with the size's index as ``table`` and the window's ``fingerprint``.

    ``sizes`` must be odd and ascending. A window is the slice of ``features``, one hash per word, that begins at
    ``start``; positions past the end count as zero. Each size reuses the bit counts of the previous size.
    """
    input_cols = windows.columns
    digits = defaultdict(list)
    fingerprint_cols = []
    for prev_size, size in pairwise([0, *sizes]):
        for step_start in range(prev_size, size, _WORDS_PER_STEP):
            positions = range(step_start, min(step_start + _WORDS_PER_STEP, size))
            word_exprs = {
                f"word_{pos}": f"coalesce(get(features, start + {pos}), 0L)"
                for pos in positions
            }
            digits[0] += word_exprs
            windows = _carry_save_add(
                _with_expressions(windows, word_exprs), digits, positions.stop
            )
            if positions.stop == size:
                fingerprint_cols.append(f"fingerprint_{size}")
                windows = _with_expressions(
                    windows,
                    {fingerprint_cols[-1]: _threshold_expr(digits, size // 2 + 1)},
                )
            windows = _with_codegen_barrier(
                windows, [*input_cols, *fingerprint_cols, *chain(*digits.values())]
            )
    return windows.select(
        *input_cols,
        F.posexplode(F.array(*fingerprint_cols)).alias("table", "fingerprint"),
    )


def fingerprint_block_keys(fingerprint: Column, table: Column) -> Column:
    """Return one join key per fingerprint block. Keys only match between fingerprints with the same ``table``."""
    keys, bit_offset = [], 0
    for block, bits in enumerate(BLOCK_BITS):
        prefix = F.shiftleft(
            (table * len(BLOCK_BITS) + block).cast("long"), max(BLOCK_BITS)
        )
        keys.append(
            prefix.bitwiseOR(
                F.shiftrightunsigned(fingerprint, bit_offset).bitwiseAND(
                    (1 << bits) - 1
                )
            )
        )
        bit_offset += bits
    return F.array(*keys)


def block_flip_masks(radius: int) -> list[list[int]]:
    """Return the bit-flip masks to index each block under, so that every fingerprint within ``radius`` is matched.

    By the pigeonhole principle, if every block differed in more bits than these masks flip, the total distance
    would exceed the radius.
    """
    flip_counts = range(radius // len(BLOCK_BITS) + 1)
    return [
        [
            sum(1 << bit for bit in flipped)
            for count in flip_counts
            for flipped in combinations(range(bits), count)
        ]
        for bits in BLOCK_BITS
    ]


def _carry_save_add(
    df: DataFrame, digits: dict[int, list[str]], max_count: int
) -> DataFrame:
    """Apply adder layers until ``digits``, updated in place, has one column per bit of a count up to ``max_count``."""
    layer = 0
    while unreduced := [
        power for power, names in sorted(digits.items()) if len(names) > 1
    ]:
        layer_exprs, layer = {}, layer + 1
        for power in reversed(unreduced):
            pending, digits[power] = digits[power], []
            while (
                len(pending) > 2
                or len(pending) == 2
                and not digits[power]
                and power == unreduced[0]
            ):
                (a, b, *c), pending = pending[:3], pending[3:]
                name = f"digit_{max_count}_{layer}_{len(layer_exprs)}"
                layer_exprs[name] = " ^ ".join([a, b, *c])
                digits[power].append(name)
                if 2 << power <= max_count:
                    layer_exprs[f"{name}_carry"] = (
                        f"({a} & {b}) | ({c[0]} & ({a} | {b}))" if c else f"{a} & {b}"
                    )
                    digits[power + 1].append(f"{name}_carry")
            digits[power] += pending
        df = _with_expressions(df, layer_exprs)
    return df


def _threshold_expr(digits: dict[int, list[str]], threshold: int) -> str:
    """Build a SQL expression that sets the bits whose count is at least ``threshold``, comparing low digits first."""
    expression = "-1L"
    for power, (name,) in sorted(digits.items()):
        expression = f"({name} {'&' if threshold >> power & 1 else '|'} {expression})"
    return expression


def _with_expressions(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def _with_codegen_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass ``columns`` unchanged through a single-row generator to end one step of the adder.

    Spark starts a new generated method at the generator and does not push filters below it. Predicate pushdown
    through the adder would inline every shared subexpression, making the filter grow exponentially.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
