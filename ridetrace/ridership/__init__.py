"""Fare-card tap analysis: destination inference, fare chains and demand estimation."""
