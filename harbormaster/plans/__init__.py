"""Jobs over the passenger tables, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds the Parquet tables (manifest, arrivals, outcomes,
model_scores, manifest_lines, score_requests). Outputs that jobs must keep
(prepared tables, models, baselines, documents) go under the shared folder
named by ``spark.checkpoint.dir``.
"""
