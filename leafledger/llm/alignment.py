"""Edit distances between lists of words by one banded alignment, in built-in functions only.

The table of edit distances is swept from corner to corner. A cell needs only the last cell of its
own diagonal and of the two beside it, so one array with a cost for each diagonal of the band is
all the state. When the sweep ends, that array holds the distance to every place to stop at.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)


def prefix_edit_distances(
    words: Column, wording: Column, shortest: Column, slack: int
) -> Column:
    """The edits from ``wording`` to the first ``shortest`` of ``words``, to one more, and so on.

    The band holds the diagonals on which those alignments start and end, and ``slack`` more on
    either side. A distance is too high only if every best alignment leaves it. Both arrays are read
    for each cell, so they should be plain columns. Either may be empty; a null one gives null.
    """
    wanted = array_size(wording)
    offered = array_size(words)
    lowest = least(shortest - wanted, lit(0)) - slack
    highest = greatest(offered - wanted, lit(0)) + slack

    def advance(costs: Column, front: Column) -> Column:
        def cell(cost: Column, lane: Column) -> Column:
            place = shiftright(front["places"] - lane, 1)
            position = shiftright(front["positions"] + lane, 1)
            differs = get(words, position) != get(wording, place)
            gap = least(get(costs, lane - 1), get(costs, lane + 1)) + 1
            is_due = ((front["places"] - lane) % 2 == 0) & differs.isNotNull()
            return when(is_due, least(cost + differs.cast("int"), gap)).otherwise(cost)

        return transform(costs, cell)

    def front_at(step: Column) -> Column:
        """Twice the indexes at which the front crosses the lowest diagonal."""
        return struct(
            (step - lowest).alias("places"), (step + lowest).alias("positions")
        )

    fronts = transform(sequence(lit(0), wanted + offered), front_at)
    edge = transform(sequence(lowest, highest), lambda diagonal: F.abs(diagonal))
    swept = aggregate(fronts, edge, advance)
    return F.slice(swept, shortest - wanted - lowest + 1, offered - shortest + 1)
