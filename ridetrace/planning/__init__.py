"""Planned journeys: trip planner requests, their responses, and the legs parsed from them."""
