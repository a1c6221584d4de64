"""Check the neural network's gradient against finite differences."""

import numpy as np

from resaleworks.learners import network


def test_backpropagation_overwrites_gradient_buffer_in_place():
    shape = (4, 5, 3, 1)
    rng = np.random.default_rng(1)
    weights = network._initialize_state(shape)[0].astype(float)
    inputs = rng.normal(size=(16, 4))
    labels = rng.normal(size=16)

    def loss(params):
        outputs = network._forward_pass(
            network._unflatten_weights(params, shape), inputs
        )[-1][:, 0]
        return np.mean((outputs - labels) ** 2)

    grad = np.full_like(weights, np.nan)
    layer_grads = network._unflatten_weights(grad, shape)
    layers = network._unflatten_weights(weights, shape)
    network._backpropagate(layer_grads, layers, inputs, labels)
    perturbations = 1e-6 * np.eye(len(weights))
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert np.allclose(grad, expected, atol=1e-8)
