"""wardline: time-to-discharge analytics on irregular hospital event logs, on Spark.

The library turns raw chart, lab and admission tables into a step matrix, fills and
scales it, cuts each stay's timeline into fixed-length windows labelled with the
hours left until discharge, fits regression models on those windows and reports
their error.  Every operator is a DataFrame-to-DataFrame function; composite jobs
live in :mod:`wardline.plans`.
"""

__version__ = "0.1.0"

STAY = ["subject_id", "hadm_id"]
STEP = ["subject_id", "hadm_id", "charttime", "hospital_expire_flag"]
WINDOW_KEY = ["subject_id", "hadm_id", "pos"]
