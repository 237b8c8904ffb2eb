"""Submit a job's model fits to Spark with bounded concurrency.

A boosted model runs as a long sequence of short Spark jobs, while a sub-forest runs as a few long ones. Without a
limit, sub-forests would take all cores and memory, starving boosted models of nearly all their rounds until they finish.
"""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillcast.models.learners import Effort, Learner, Piece
from tillcast.models.training import TrainingSet

log = logging.getLogger(__name__)

Part = TypeVar("Part")
Whole = TypeVar("Whole")

POOL_PROPERTY = "spark.scheduler.pool"

# A second sub-model uses the idle time between the first one's jobs. At most eight are in memory on any cluster size.
MIN_AT_ONCE, MAX_AT_ONCE = 2, 8

# Each boosted model caches a copy of its training data. Once every core has one task running and one queued, another
# model adds no throughput and only spills those caches to disk, where every level of every tree must re-read them.
CHAIN_TASKS_PER_CORE = 2


@dataclass(frozen=True, eq=False)
class FitSpec(Generic[Part, Whole]):
    """Specification of a model to fit and how to compute a result from it.

    ``use`` takes a sub-model (``Piece``) and returns only the output needed, so its trees can be freed immediately.
    ``combine`` receives these partial results in sub-model order as soon as all of them are available.
    """

    name: str
    learner: Learner
    training: TrainingSet
    use: Callable[[Piece], Part]
    combine: Callable[[list[Part]], Whole]


def run_fits(spark: SparkSession, fits: Sequence[FitSpec[Part, Whole]]) -> list[Whole]:
    """Run the sub-models of all fits from a single queue, longest first, and return each fit's result.

    Under the FAIR scheduler, each model name gets its own pool. The first error aborts the run once the in-flight
    sub-models have finished.
    """
    tasks = (
        _FitTask(fit, index, piece)
        for fit in fits
        for index, piece in enumerate(fit.learner.pieces())
    )
    queue = deque(
        sorted(tasks, key=lambda task: -task.effort.passes * task.fit.training.size)
    )
    running: dict[Future, _FitTask] = {}
    partial_results: dict[FitSpec, dict[int, Part]] = {fit: {} for fit in fits}
    results: dict[FitSpec, Whole] = {}

    with ThreadPoolExecutor(MAX_AT_ONCE) as thread_pool:
        while queue or running:
            while queue and _has_capacity(
                queue[0], running.values(), spark.sparkContext.defaultParallelism
            ):
                task = queue.popleft()
                running[
                    thread_pool.submit(
                        inheritable_thread_target(spark)(task.run), spark
                    )
                ] = task
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                fit, index, _ = running.pop(future)
                partial_results[fit][index] = future.result()
                if len(partial_results[fit]) == len(fit.learner.pieces()):
                    results[fit] = fit.combine(
                        [
                            partial_results[fit][index]
                            for index in sorted(partial_results[fit])
                        ]
                    )
    return [results[fit] for fit in fits]


class _FitTask(NamedTuple):
    fit: FitSpec
    place: int
    piece: Piece

    @property
    def effort(self) -> Effort:
        return self.piece.learner.effort(self.fit.training.size)

    def run(self, spark: SparkSession) -> Part:
        start_time = time.monotonic()
        description = f"piece {self.place + 1} of {self.fit.name} on {self.fit.training.size} rows"
        spark.sparkContext.setLocalProperty(POOL_PROPERTY, self.fit.name)
        spark.sparkContext.setJobDescription(description)
        result = self.fit.use(self.piece)
        log.info("Finished %s in %.0f s", description, time.monotonic() - start_time)
        return result


def _has_capacity(
    candidate: _FitTask, running: Collection[_FitTask], n_cores: int
) -> bool:
    """Return whether ``candidate`` can start now.

    Boosted models can share cores, but a sub-forest would monopolize them, so it waits for an idle core. The FAIR
    scheduler alone cannot enforce this because it never preempts a running task.
    """
    if not MIN_AT_ONCE <= len(running) < MAX_AT_ONCE:
        return len(running) < MIN_AT_ONCE
    tasks_per_core = CHAIN_TASKS_PER_CORE if candidate.effort.is_chain else 1
    return sum(task.effort.tasks for task in running) < n_cores * tasks_per_core
