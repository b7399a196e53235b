from intakeboard.cli import main

main()
