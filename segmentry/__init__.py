"""Segment the users of a question-and-answer community by activity and question topics, using Spark."""

from segmentry.clustering.kmeans import Model, StopRule, fit, fit_all
from segmentry.clustering.training import ModelKey, TrainingSet
from segmentry.jobs.segmentation import FitOptions, cluster_askers, cluster_users
from segmentry.session import create_session
from segmentry.sources.dumps import read_dump
from segmentry.sources.models import ActivityModel
from segmentry.sources.tables import Export

__all__ = [
    "ActivityModel",
    "Export",
    "FitOptions",
    "Model",
    "ModelKey",
    "StopRule",
    "TrainingSet",
    "cluster_askers",
    "cluster_users",
    "create_session",
    "fit",
    "fit_all",
    "read_dump",
]
