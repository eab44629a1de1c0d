"""Models over the observation history. All observations are made up for the tests."""

from skyledger.plans import models
from tests.fixtures import history_df


def test_forest_keeps_the_place_of_each_row(spark, monkeypatch):
    """Growing a level must not walk every tree from its root again."""
    made = []
    forest = models.RandomForestClassifier
    monkeypatch.setattr(models, "RandomForestClassifier", lambda **given: made.append(forest(**given)) or made[-1])
    series = [(i, f"2025-{1 + i // 10:02d}-{1 + i % 10:02d} 12:00:00", 20.0 + i % 3, 19.0, 1010, "Clear" if i % 3 else "Rain", "x")
              for i in range(110)]
    assert models.condition_classifier(history_df(spark, series)).count() == 20
    assert made and all(m.getCacheNodeIds() for m in made)
