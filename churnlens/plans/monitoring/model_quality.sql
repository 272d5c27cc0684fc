WITH grouped AS (SELECT *, model_version AS grp FROM {{judged_predictions}})
SELECT grp AS model_version, predictions, churners, auc, log_loss FROM {{quality_by_group}}
