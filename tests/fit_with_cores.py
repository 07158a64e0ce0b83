"""Fit three tree classifiers on a day archive with the given core count; print feature importances and predictions."""

import json
import sys
from functools import partial

from pyspark.ml.classification import GBTClassifier

from voltsift.operators import models
from voltsift.operators.features import numeric_features
from voltsift.session import run_concurrently, session_builder
from voltsift.sources.inputs import InputFolder


def fit_and_predict(spark, data_dir):
    days_df = InputFolder(spark, data_dir).day_archive()
    training_set = models.TrainingSet.build(
        days_df, models.Target.any_fault(), numeric_features(days_df)
    )

    def run_classifier(classifier):
        model = training_set.fit(classifier)
        predictions = (
            model.predict_fault(days_df).select("eic", "day", "prediction").toArrow()
        )
        sorted_predictions = predictions.sort_by(
            [("eic", "ascending"), ("day", "ascending")]
        )
        return [
            model.classifier.featureImportances.toArray().tolist(),
            sorted_predictions["prediction"].to_pylist(),
        ]

    classifiers = [
        models.random_forest(trees=8, depth=5),
        GBTClassifier(maxIter=3, seed=42),
        models.decision_tree(),
    ]
    return run_concurrently(
        spark, [partial(run_classifier, classifier) for classifier in classifiers]
    )


if __name__ == "__main__":
    session = session_builder().master(f"local[{sys.argv[1]}]").getOrCreate()
    print(json.dumps(fit_and_predict(session, sys.argv[2])))
