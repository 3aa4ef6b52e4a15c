"""Analysis of the stop and route network: feed versions, topology and reachability."""
