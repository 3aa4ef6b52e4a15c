"""Transfer analysis: time between boardings, and which transfers exceed the fare window."""
