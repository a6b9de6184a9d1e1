import re
from pathlib import Path

from nthwise.cli import discover_jobs

ROOT = Path(__file__).resolve().parents[1]


def test_readme_examples_run(spark, data_root, tmp_path):
    namespace = {
        "spark": spark,
        "data_dir": str(data_root / "sf0.001"),
        "out_dir": str(tmp_path),
    }
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    assert namespace["store"].read("top").count() > 0


def test_docs_list_every_job():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "jobs.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_jobs) == list(discover_jobs())
