"""Analyses of traffic jams, demand, events and the road network."""
