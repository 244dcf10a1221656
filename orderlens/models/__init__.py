"""Late-delivery risk models: preprocessing, learners, calibration, bundles and scoring."""
