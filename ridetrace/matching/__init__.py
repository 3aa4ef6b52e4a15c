"""Match planned journeys to the observed bus trips that could have served them."""
