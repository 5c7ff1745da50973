"""Predict which recommended stock transfers between distribution centres will be carried out.

Spark jobs that ingest and validate the planning feed, fit one tree ensemble per
product network, evaluate and score it, publish predictions, and report on the
feed and the published predictions.
"""
