import gc

from homeworth.runtime.tasks import optimise_for_short_tasks


def test_short_task_function_is_pickled_once_across_jobs(spark):
    pickle_calls = []

    class PickleSpy:
        def __reduce__(self):
            pickle_calls.append(self)
            return int, (5,)

    increment = PickleSpy()
    rdd = spark.sparkContext.parallelize([1, 2], 2)
    task_fn = optimise_for_short_tasks(lambda x: x + increment)
    assert [rdd.map(task_fn).collect() for _ in range(3)] == [[6, 7]] * 3
    assert len(pickle_calls) == 1


def test_short_tasks_limit_gc_tracked_objects_and_still_collect_cycles(spark):
    def get_gc_counts(_) -> tuple[int, int]:
        tracked_count, cycle = len(gc.get_objects()), []
        gc.collect()
        cycle.append(cycle)
        del cycle
        return tracked_count, gc.collect()

    gc_counts = (
        spark.sparkContext.parallelize(range(4), 4)
        .map(optimise_for_short_tasks(get_gc_counts))
        .collect()
    )
    assert all(
        tracked_count < 11_000 and collected_count > 0
        for tracked_count, collected_count in gc_counts
    )
