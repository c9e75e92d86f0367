"""Lazy DataFrame plans for the monthly seller report: the scorecard, the KPIs and their inputs."""
