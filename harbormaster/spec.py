"""Column roles of a classification table and the settings of its preparation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns play which role, and how raw values become model features.

    key          row identity; the keyed split hashes it.
    label        0/1 target.
    features     model features, in the order the feature vector uses.
    mean_fill    numeric features whose missing values (NULL or NaN) get the mean.
    mode_fill    text features whose NULL gets the most frequent value.
    binary       text feature -> the exact text that encodes as 1 (else 0).
    code_tables  text feature -> ordered (text, code) pairs; other text gets default_code.
    numeric      features monitored by binned PSI.
    categorical  features monitored by category-share PSI.
    """

    key: str = "PassengerId"
    label: str = "Survived"
    features: tuple[str, ...] = ("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked")
    mean_fill: tuple[str, ...] = ("Age", "Fare")
    mode_fill: tuple[str, ...] = ("Embarked",)
    binary: tuple[tuple[str, str], ...] = (("Sex", "male"),)
    code_tables: tuple[tuple[str, tuple[tuple[str, int], ...]], ...] = (
        ("Embarked", (("S", 0), ("C", 1))),
    )
    default_code: int = 2
    numeric: tuple[str, ...] = ("Pclass", "Age", "SibSp", "Parch", "Fare")
    categorical: tuple[str, ...] = ("Sex", "Embarked")
    seed: int = 42
    train_fraction: float = 0.8
    folds: int = 3

    @property
    def binary_map(self) -> dict[str, str]:
        return dict(self.binary)

    @property
    def code_map(self) -> dict[str, tuple[tuple[str, int], ...]]:
        return dict(self.code_tables)


# The passenger table's roles: label Survived, seven features in model order,
# Sex 1 for exactly "male", Embarked S=0, C=1, anything else 2.
PASSENGERS = FeatureSpec()
