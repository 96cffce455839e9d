import re
from pathlib import Path


def test_readme_example_runs(spark, small_dir):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "input_dir": small_dir}
    exec(example, namespace)
    assert (
        namespace["scored"].where("score BETWEEN 0 AND 1").count()
        == namespace["shown"].count()
    )
