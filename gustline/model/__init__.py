"""The forecast network, with Spark training and scoring distributed across farms, turbines and time."""
