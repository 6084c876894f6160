"""Statistical models fitted on the latest data.

Each model is fitted with Spark aggregations over the full dataset. Only a small number of model
parameters are collected to the driver.
"""
