"""DataFrame-to-DataFrame stages of the model build and its reports."""
