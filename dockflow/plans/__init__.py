"""End-to-end report plans built from one shared aggregate over the trips."""
