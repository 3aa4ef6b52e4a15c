"""Map matching: derive trips and stop passage times from raw GPS pings."""
