"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002) whose two halves
are the digits at even and odd positions. Each round hashes the key and one half with SHA-256 and adds the result to the
other half, digit by digit and modulo each digit's radix, so the output always has the same radices as the input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, *, inverse: bool = False
) -> Column:
    """Apply the keyed permutation, or its inverse, to an array of ``digits``, each less than its radix.

    Each ``tweak`` selects an independent permutation.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return position % 2 == round_number % 2

        def shift_digit(digit: Column, position: Column) -> Column:
            inactive_half = F.filter(state, lambda _, i: ~is_active(i))
            context = lit(key), tweak, round_number, position, radices.cast("string")
            message = concat_ws("|", *context, inactive_half.cast("string"))
            shift = conv(substring(sha2(message, 256), 1, 15), 16, 10).cast("long")
            return pmod(
                digit - shift if inverse else digit + shift, radices[position]
            ).cast("int")

        return transform(
            state,
            lambda digit, i: when(is_active(i), shift_digit(digit, i)).otherwise(digit),
        )

    first_round, last_round = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    return aggregate(sequence(lit(first_round), lit(last_round)), digits, apply_round)
