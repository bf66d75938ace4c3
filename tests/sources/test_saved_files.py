"""Tests for reading saved responses. All response bodies are synthetic."""

from tests.helpers import rows
from touchline.sources import saved_files


def test_many_files_are_listed_by_few_tasks_and_read_once(spark, tmp_path):
    sc = spark.sparkContext
    bodies = {n: "{}" if n else "" for n in range(40 * sc.defaultParallelism)}
    for response_id, body in bodies.items():
        folder = tmp_path / f"L{response_id}" / "2024"
        folder.mkdir(parents=True)
        (folder / f"{response_id}.json").write_text(body)

    sc.setLocalProperty("spark.jobGroup.id", "many files")
    try:
        responses = saved_files.read_saved_responses(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    actual = responses.select("response_id", "competition", "body")
    assert rows(actual) == [
        (response_id, f"L{response_id}", body) for response_id, body in bodies.items()
    ]
    assert not any(name.endswith(".json") for name in responses.inputFiles())
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many files"))
    task_count = sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    assert 0 < task_count <= len(bodies) / 4
