"""k-means from many starts of many cohorts at once.

Every pass over the pages is one Spark job that serves all starts of all
cohorts: tasks find each page's nearest centre and add the pages up by group,
Spark adds up the tasks, and only the sums of the groups reach the driver.
The number of jobs is that of the start which takes the most steps, however
many starts and cohorts there are.

Most starts choose their first centres as k-means++ does, with chances that
grow with the squared distance to those chosen before, the others choose any
page.  Draws depend on a page's features and the seed, not on the task that
holds it, so fits are reproducible.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct vectors in each task of a pass.
VECTORS_PER_TASK = 20_000
# Vectors that a task compares with all centres at once.
VECTORS_AT_ONCE = 2048
# Fits from k-means++ seeds for each start asked for, besides one from any pages.  They share their passes, so that
# more of them cost little, and the best of a hundred hardly depends on luck.
SPREAD_FITS = 4
# Centres that move less than this have come to rest.
AT_REST = 1e-10


@dataclass
class Centres:
    """The best start: its centres (one row each), its cost and its seed."""

    centres: np.ndarray
    cost: float
    seed: int


def _by_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Cohort, vectors, pages of each vector and its hash, for every cohort of every batch."""
    for batch in batches:
        for begin in range(0, batch.num_rows, VECTORS_AT_ONCE):
            cohort, vectors, pages, mark = batch.slice(begin, VECTORS_AT_ONCE).columns
            cohort, vectors = cohort.to_numpy(), vectors.flatten().to_numpy().reshape(len(cohort), -1)
            for one in np.unique(cohort):
                here = cohort == one
                yield int(one), vectors[here], pages.to_numpy()[here], mark.to_numpy()[here].view(np.uint64)


def _draws(marks: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Even random numbers between 0 and 1 for each vector (rows) and start (columns)."""
    x = marks[:, None] ^ salts
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2**-54


def _first_centres(points: DataFrame, wanted: list[tuple[int, int]], seeds: np.ndarray, spread: np.ndarray) -> list[np.ndarray]:
    """For each (cohort, k) the first centres of all starts: starts x k x features."""
    salts = np.array([np.random.default_rng([seed, wide]).integers(2**63, size=max(k for _, k in wanted))
                      for seed, wide in zip(seeds.tolist(), spread.tolist())], np.uint64)
    starts = len(seeds)
    chosen = [np.zeros((starts, 0, 0))] * len(wanted)
    for step in range(salts.shape[1]):
        def pick(batches, step=step, chosen=chosen):
            for cohort, vectors, pages, marks in _by_cohort(batches):
                for number, (of, k) in enumerate(wanted):
                    if of != cohort or k <= step:
                        continue
                    near = np.full((len(vectors), starts), np.inf if step else 1.0)
                    for centre in range(step):
                        near = np.minimum(near, ((vectors[:, None] - chosen[number][:, centre]) ** 2).sum(2))
                    # The shortest of these waiting times falls on each vector with a chance in proportion to its weight.
                    with np.errstate(divide="ignore"):
                        wait = -np.log(_draws(marks, salts[:, step])) / (pages[:, None] * np.where(spread, near, near > 0))
                    first = wait.argmin(0)
                    yield pa.RecordBatch.from_pydict({
                        "start": number * starts + np.arange(starts), "wait": wait[first, np.arange(starts)],
                        "features": pa.array(list(vectors[first]), pa.list_(pa.float64()))})

        found = (points.mapInArrow(pick, "start bigint, wait double, features array<double>")
                 .groupBy("start").agg(F.min_by("features", "wait").alias("features")).collect())
        drawn = {r["start"]: r["features"] for r in found}
        chosen = [old if k <= step else np.concatenate([old.reshape(starts, step, -1) if step else np.zeros((starts, 0, len(found[0][1]))),
                                                        np.array([[drawn[number * starts + s]] for s in range(starts)])], 1)
                  for number, (old, (_, k)) in enumerate(zip(chosen, wanted))]
    return chosen


def _group_sums(points: DataFrame, tasks: int, wanted: list[tuple[int, int]], centres: list[np.ndarray]) -> list[np.ndarray]:
    """Pages, summed squares and summed features of the pages nearest each centre: starts x k x (2 + features)."""
    ends = np.cumsum([c.shape[0] * c.shape[1] for c in centres])
    width = 2 + next(c.shape[2] for c in centres if len(c))
    names = [f"sum_{i}" for i in range(width)]

    def add_up(batches):
        sums = np.zeros((ends[-1], width))
        for cohort, vectors, pages, _ in _by_cohort(batches):
            for (of, k), at, end in zip(wanted, centres, ends):
                if of != cohort or not len(at):
                    continue
                flat = at.reshape(-1, at.shape[2])
                distance = ((flat**2).sum(1) - 2 * vectors @ flat.T).reshape(len(vectors), len(at), k)
                member = (distance.argmin(2)[:, :, None] == np.arange(k)) * pages[:, None, None]
                parts = np.column_stack([np.ones(len(vectors)), (vectors**2).sum(1), vectors])
                sums[end - len(flat):end] += member.reshape(len(vectors), -1).T @ parts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), *map(pa.array, sums.T.copy())], ["centre", *names])

    added = points.mapInArrow(add_up, "centre bigint, " + ", ".join(f"{n} double" for n in names))
    if tasks > 1:
        added = added.groupBy("centre").agg(*(F.sum(n).alias(n) for n in names))
    added = added.toArrow().sort_by("centre")
    sums = np.column_stack([added[n].to_numpy() for n in names])
    return [part.reshape(*c.shape[:2], width) for part, c in zip(np.split(sums, ends[:-1]), centres)]


def best_centres(vectors: DataFrame, wanted: dict[Hashable, tuple[int, int]], starts: int, seed: int, max_iter: int,
                 cohort_col: str | None = None) -> dict[Hashable, Centres]:
    """For each name in `wanted`, a (cohort, k), the centres of the cheapest start that uses all k groups.

    `vectors` has a `features` vector per page and, with `cohort_col`, a whole
    number that tells the cohorts apart; without it all pages are cohort 0.
    From its first centres each start repeats Lloyd's steps until the centres
    rest.  Pages with the same features count as one vector with a weight; a
    cohort with fewer than k distinct vectors gets one centre for each.  Ties
    go to the lower seed.
    """
    cohort = F.col(cohort_col).cast("bigint") if cohort_col else F.lit(0).cast("bigint")
    points = (vectors.select(cohort.alias("cohort"), vector_to_array("features").alias("features"))
              .groupBy("cohort", "features").agg(F.count("*").cast("double").alias("pages"))
              .withColumn("mark", F.xxhash64("features")))
    distinct = {r["cohort"]: r["count"] for r in points.groupBy("cohort").count().collect()}
    tasks = -(-sum(distinct.values()) // VECTORS_PER_TASK)
    points = points.repartition(tasks, "mark").persist()
    names, pairs = list(wanted), [(of, min(k, distinct[of])) for of, k in wanted.values()]
    seeds = seed + np.arange(starts * (SPREAD_FITS + 1))
    spread = np.arange(len(seeds)) < starts * SPREAD_FITS
    best: dict[Hashable, Centres] = {}
    try:
        centres, running = _first_centres(points, pairs, seeds, spread), [seeds] * len(pairs)
        for step in range(max_iter):
            sums = _group_sums(points, tasks, pairs, centres)
            for number, (name, old, new) in enumerate(zip(names, centres, sums)):
                pages = new[:, :, :1]
                means = np.where(pages > 0, new[:, :, 2:] / np.maximum(pages, 1), old)
                costs = np.maximum((new[:, :, 1] - pages[:, :, 0] * (means**2).sum(2)).sum(1), 0)
                rests = (np.abs(means - old) < AT_REST).all((1, 2)) | (step == max_iter - 1)
                for s in np.flatnonzero(rests & (pages > 0).all((1, 2))):
                    found = Centres(means[s], float(costs[s]), int(running[number][s]))
                    if name not in best or (found.cost, found.seed) < (best[name].cost, best[name].seed):
                        best[name] = found
                centres[number], running[number] = means[~rests], running[number][~rests]
            if not any(map(len, centres)):
                break
    finally:
        points.unpersist()
    for name, (_, k) in zip(names, pairs):
        if name not in best:
            raise ValueError(f"k-means could not form {k} non-empty segments")
    return best
