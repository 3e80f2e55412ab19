"""Composed jobs: the model graph, loads, the weekly refresh and the registered queries."""
