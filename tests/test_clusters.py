"""Tests for clustering series by yearly seasonal profile."""

from datetime import date

import numpy as np
from shelfcast.models import clusters
from shelfcast.operators.history import monthly_history
from shelfcast.queries.inputs import Inputs
from tests.support import create_df, to_pandas


def test_clustering_is_scale_invariant(spark):
    months = [date(2017, month, 1) for month in range(1, 13)]
    rows = [(day, 1, scale, day.month * scale) for day in months for scale in (1, 8)]
    profiles = clusters.season_profiles(monthly_history(create_df(spark, rows)))
    members = to_pandas(clusters.cluster_profiles(profiles).members)
    assert len(members) == 2 and members.cluster.nunique() == 1
    np.testing.assert_allclose(members.distance, 0, atol=1e-12)


def test_clustering_reports_convergence(spark, chain_dir):
    profiles = clusters.season_profiles(monthly_history(Inputs(spark, chain_dir).sales))
    assert clusters.cluster_profiles(profiles).converged
    assert not clusters.cluster_profiles(profiles, max_steps=1).converged
