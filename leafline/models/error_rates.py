"""Each site's error rates and each week's true status, estimated together (Dawid and Skene, 1979).

EM needs some seventy rounds here, and a round is far too little work for a pass over a cluster. So the verdicts are
cut into *shards* of whole items, and one pass takes every shard through all rounds. Most sites lie within a shard.
For the others, and for the prior, a shard adds what the other shards counted in the same round of the pass before.
This is waveform relaxation: pass ``k`` is exact for at least ``k`` rounds, and a few passes reproduce the whole course
of plain EM, so the result is its fixed point and does not depend on the shards.

The more shards there are, the more rounds the slowest needs. A shard that has settled far within the tolerance
therefore rests until the other shards move its rates, and so costs what its own rounds do.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from leafline.operators.sites import VOTE_KEY, compute_weekly_votes
from leafline.operators.skew import (
    skew_aware_join,
    repartition_for_compute,
    force_shuffle_join,
    salted_join,
)
from leafline.schemas import SPECIES_PHENOPHASE_KEY
from leafline.storage.scratch import materialize

SHARD_VERDICTS = 250_000

# A shared site costs 32 bytes per round, so the first pass has few. Later ones have this many more than EM needs.
SPARE_ROUNDS = 24

# A shard rests while nothing in it moves by more than this share of the tolerance.
REST_SHARE = 1e-5

# The counts of a site in very many shards, such as the prior, are first summed in this many groups.
_SUM_GROUPS = 64

# The prior is counted like a site that says yes once to every item. No real site has a negative id.
_PRIOR = -1

_TILE_KEYS = ["lat_band", "lon_band"]
_SHARD_STATE_SCHEMA = (
    "shard BIGINT, site_id INT, counts ARRAY<DOUBLE>, drift DOUBLE, moves ARRAY<DOUBLE>"
)
_VERDICT_COLUMNS = ["site_id", *SPECIES_PHENOPHASE_KEY, "week_start", "verdict"]


class _Shard:
    """The verdicts of one shard, and for the sites that it shares, their ``own`` and ``total`` counts so far.

    Counts are by round, site, true status and verdict: how many verdicts of each kind are expected.
    """

    def __init__(self, verdicts: pa.Table, shared: pa.Table, n_rounds: int):
        self.n_rounds = n_rounds
        items = np.unique(verdicts["item"].to_numpy(), return_inverse=True)[1]
        self.n_verdicts = len(items)
        n_items = items.max() + 1
        self.items = np.append(items, np.arange(n_items))
        self.said = np.append(verdicts["verdict"].to_numpy(), np.ones(n_items, int))
        site_ids = np.append(verdicts["site_id"].to_numpy(), np.full(n_items, _PRIOR))
        site_ids, self.sites = np.unique(site_ids, return_inverse=True)
        self.shared = np.searchsorted(site_ids, shared["site_id"].to_numpy())
        self.own, self.total = (self._course(shared[name]) for name in ("own", "total"))

    def _course(self, counts: pa.ChunkedArray) -> np.ndarray:
        """Stored counts over this pass's rounds. Rounds beyond the last pass's horizon repeat its last."""
        by_site = pc.list_flatten(counts).to_numpy().reshape(len(counts), -1, 2, 2)
        return by_site.take(np.arange(self.n_rounds), axis=1, mode="clip").swapaxes(
            0, 1
        )

    def rounds(
        self, follow_totals: bool, rest: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """Round by round: the shared sites' own counts, all sites' chances, the items' ``p_yes``, and its largest move.

        With ``follow_totals``, shared sites keep the counts of the pass before, and so are alike in all shards. A
        round without a move beyond ``rest`` stands for the next ones, until the shared counts have shifted by as much.
        """
        cells = 2 * self.sites + self.said
        real = slice(self.n_verdicts)
        n_cells = 2 * (self.sites.max() + 1)
        n_said = np.bincount(cells, minlength=n_cells).reshape(-1, 2)
        p_yes = np.bincount(self.items[real], self.said[real]) / np.bincount(
            self.items[real]
        )
        outcome = settled_at = leeway = None
        for given in self.total if follow_totals else self.total - self.own:
            if settled_at is not None and (np.abs(given - settled_at) <= leeway).all():
                yield outcome
                continue
            if_yes = np.bincount(cells, p_yes[self.items], n_cells).reshape(-1, 2)
            counts = np.stack([n_said - if_yes, if_yes], axis=1)
            own = counts[self.shared]
            counts[self.shared] = given if follow_totals else given + own
            chances = (1 + counts) / (2 + counts.sum(axis=2, keepdims=True))
            evidence = np.log(chances[:, 1] / chances[:, 0])
            evidence[0] = np.log((1 + counts[0, 1, 1]) / (1 + counts[0, 0, 1]))
            p_yes, before = (
                1 + np.tanh(np.bincount(self.items, evidence.ravel()[cells]) / 2)
            ) / 2, p_yes
            move = np.abs(p_yes - before).max()
            settled_at = given if move <= rest else None
            leeway = rest * (1 + counts[self.shared])
            outcome = own, chances, p_yes, move
            yield outcome


def _update_shard_counts(
    n_rounds: int, rest: float, verdicts: pa.Table, shared: pa.Table
) -> pa.Table:
    """Each shared site's new ``counts``, and the most by which their change shifts its rates: their ``drift``."""
    shard = _Shard(verdicts, shared, n_rounds)
    rounds = shard.rounds(follow_totals=False, rest=rest)
    own, moves = map(np.array, zip(*((own, move) for own, _, _, move in rounds)))
    weights = 2 + np.maximum(shard.total, own).sum(axis=3, keepdims=True)
    return pa.table(
        {
            "shard": shared["shard"],
            "site_id": shared["site_id"],
            "counts": pa.array(list(own.swapaxes(0, 1).reshape(len(shared), -1))),
            "drift": (np.abs(own - shard.own) / weights).max(axis=(0, 2, 3)),
            "moves": pa.array([moves if site == 0 else None for site in shard.shared]),
        }
    )


def _finalise_estimates(
    n_rounds: int, rest: float, verdicts: pa.Table, shared: pa.Table
) -> pa.Table:
    shard = _Shard(verdicts, shared, n_rounds)
    [(_, chances, p_yes, _)] = deque(
        shard.rounds(follow_totals=True, rest=rest), maxlen=1
    )
    items = shard.items[: shard.n_verdicts]
    sites = shard.sites[: shard.n_verdicts]
    estimates = {
        "p_yes": p_yes[items],
        "false_yes_rate": chances[sites, 0, 1],
        "false_no_rate": chances[sites, 1, 0],
    }
    return pa.table({name: verdicts[name] for name in _VERDICT_COLUMNS} | estimates)


def _sharded_verdicts(observations: DataFrame, shard_verdicts: int) -> DataFrame:
    """The verdicts on items that have several. A shard is a square, or a share of the items of a crowded one."""
    votes = materialize(compute_weekly_votes(observations))
    items = materialize(votes.groupBy(*VOTE_KEY).count().filter("count > 1"))
    # The valid region has fewer than 1,600 squares.
    squares = broadcast(
        items.groupBy(*_TILE_KEYS).agg(
            ceil(F.sum("count") / shard_verdicts).alias("n_shards")
        )
    )
    return (
        salted_join(votes, items.drop("count"), VOTE_KEY, counts=items)
        .join(squares, _TILE_KEYS)
        .withColumns(
            {"verdict": expr("tinyint(vote > 0)"), "item": xxhash64(*VOTE_KEY)}
        )
        .select(
            *_VERDICT_COLUMNS,
            "item",
            xxhash64(*_TILE_KEYS, pmod("item", "n_shards")).alias("shard"),
        )
    )


def _init_shared_sites(verdicts: DataFrame) -> DataFrame:
    """Each shard with the prior and its sites that other shards have too, before anything is counted."""
    places = materialize(
        verdicts.selectExpr(
            "shard", f"explode(array(site_id, {_PRIOR})) AS site_id"
        ).distinct()
    )
    spanning = (
        places.groupBy("site_id")
        .count()
        .filter(f"count > 1 OR site_id = {_PRIOR}")
        .select("site_id")
    )
    nothing = array_repeat(lit(0.0), 4)
    return skew_aware_join(places, spanning, ["site_id"]).withColumns(
        {"own": nothing, "total": nothing}
    )


def _with_totals(courses: DataFrame) -> DataFrame:
    """Each shared site's ``own`` counts in a shard with their ``total``. They are summed as whole arrays."""
    add = "(total, part) -> nvl2(total, zip_with(total, part, (a, b) -> a + b), part)"
    summed = expr(
        f"aggregate(collect_list(counts), CAST(NULL AS ARRAY<DOUBLE>), {add})"
    )
    parts = courses.groupBy("site_id", pmod("shard", _SUM_GROUPS)).agg(
        summed.alias("counts")
    )
    totals = parts.groupBy("site_id").agg(summed.alias("total"))
    return courses.selectExpr("shard", "site_id", "counts AS own").join(
        force_shuffle_join(totals), "site_id"
    )


def _apply_per_shard(
    verdicts: DataFrame, shared: DataFrame, step: Callable, returns: str
) -> DataFrame:
    paired = (
        repartition_for_compute(verdicts, "shard")
        .groupBy("shard")
        .cogroup(repartition_for_compute(shared, "shard").groupBy("shard"))
    )
    return paired.applyInArrow(lambda verdicts, shared: step(verdicts, shared), returns)


def _rounds_to_converge(courses: DataFrame, tolerance: float) -> int:
    """The number of the first round in which no item moved by more than ``tolerance``; past the horizon if none."""
    moves = courses.selectExpr("posexplode(moves) AS (round, move)").filter(
        col("move") > tolerance
    )
    moving = {number for (number,) in moves.select("round").distinct().collect()}
    return min(set(range(len(moving) + 1)) - moving) + 1


def site_error_rates(
    observations: DataFrame,
    tolerance: float = 1e-6,
    shard_verdicts: int = SHARD_VERDICTS,
) -> DataFrame:
    """Each site's weekly ``verdict``, with the chance ``p_yes`` that the truth is yes, and the site's two error rates.

    An item is a phenophase of a species in one week and square degree. A site's verdict on it is the majority of its
    reports, and only items with two verdicts or more count. ``p_yes`` starts as the share of yeses. A round sets the
    prior and each ``false_yes_rate`` and ``false_no_rate`` from the expected counts, each with one added, and then
    updates ``p_yes``. Rounds end when none moves by more than ``tolerance``.
    """
    verdicts = materialize(_sharded_verdicts(observations, shard_verdicts))
    shared = materialize(_init_shared_sites(verdicts))
    horizon = SPARE_ROUNDS
    bare = verdicts.select("shard", "item", "site_id", "verdict")
    rest = REST_SHARE * tolerance
    while True:
        courses = materialize(
            _apply_per_shard(
                bare,
                shared,
                partial(_update_shard_counts, horizon, rest),
                _SHARD_STATE_SCHEMA,
            )
        )
        shared = _with_totals(courses)
        n_rounds = _rounds_to_converge(courses, tolerance)
        drifting = (
            courses.groupBy("site_id")
            .agg(F.sum("drift").alias("drift"))
            .filter(col("drift") > tolerance)
        )
        if n_rounds <= horizon and drifting.isEmpty():
            break
        horizon = (
            4 * horizon if n_rounds > horizon else min(horizon, n_rounds + SPARE_ROUNDS)
        )
    estimates = "p_yes DOUBLE, false_yes_rate DOUBLE, false_no_rate DOUBLE"
    returns = f"{verdicts.select(*_VERDICT_COLUMNS).schema.toDDL()}, {estimates}"
    return _apply_per_shard(
        verdicts, shared, partial(_finalise_estimates, n_rounds, rest), returns
    )
