"""Models fitted to trip data: tariffs, durations, demand, flows and meter faults."""
