"""House price pipelines: feature engineering on raw sales exports, model training, evaluation and scoring."""
